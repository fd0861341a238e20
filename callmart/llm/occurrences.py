"""Find the first occurrence of every seed shared by multiple documents, for corpora with one seed per word.

One row per seed would be many times larger than the text, so seeds are shuffled as packed binary messages (parcels).
Each block of documents sends its seeds to their hash buckets, which send back the shared ones. Seeds are deduplicated
within each block first, so frequent seeds do not skew the buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callmart.llm.batches import chunk_slices, map_chunks, map_groups
from callmart.llm.hashing import mix64
from callmart.llm.ragged import bounded_slices, owners, concat_ranges, run_offsets, sums
from callmart.llm.texts import flatten_bytes, pack_sequences

BLOCK_BYTES = 1 << 21
SEEDS_PER_BUCKET = 1 << 18

_SEED_BATCH_SIZE = 1 << 17
_MESSAGE_SCHEMA = "bucket long, block long, is_echo boolean, least_source long, widths long, parcel binary"
# A run of seeds that are consecutive in both the document and its source and have the same occurrence count.
_RUN_DTYPE = np.dtype(
    [
        ("start", "i4"),
        ("length", "i4"),
        ("source_start", "i4"),
        ("source_id", "i8"),
        ("occurrences", "i8"),
    ]
)

SeedExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


class SharedSeeds(NamedTuple):
    """A document's shared seeds in order, each with its occurrence count and the location of its first occurrence."""

    start: np.ndarray
    source_id: np.ndarray
    source_start: np.ndarray
    occurrences: np.ndarray

    @staticmethod
    def of(seeds: bytes) -> SharedSeeds:
        """Decode one value of the ``seeds`` column returned by :func:`shared_seeds`."""
        runs = np.frombuffer(seeds, _RUN_DTYPE)
        starts, source_starts = (
            concat_ranges(runs[name], runs["length"])
            for name in ("start", "source_start")
        )
        source_ids, occurrences = (
            np.repeat(runs[name], runs["length"])
            for name in ("source_id", "occurrences")
        )
        return SharedSeeds(starts, source_ids, source_starts, occurrences)

    def only(self, selector: np.ndarray) -> SharedSeeds:
        """Select seeds by boolean mask or index array."""
        return SharedSeeds(*(column[selector] for column in self))


def shared_seeds(
    docs: DataFrame,
    size_col: str,
    extract_seeds: SeedExtractor,
    n_seeds: int,
    key_bits: int = 64,
) -> DataFrame:
    """Return ``doc_id`` and packed ``seeds`` for each document that shares a seed. Ids must be unique and non-null.

    ``extract_seeds`` returns a chunk's seed hashes and start positions in order, and the seed count per document.
    ``n_seeds`` is the estimated total seed count. Within a bucket, hashes are compared on their low ``key_bits`` bits.
    """
    n_buckets = n_seeds // SEEDS_PER_BUCKET + 1

    def build_block_messages(block: pa.RecordBatch) -> pa.RecordBatch:
        chunks = [
            extract_seeds(block[chunk_slice])
            for chunk_slice in chunk_slices(block[size_col])
        ]
        hashes, starts, counts = map(np.concatenate, zip(*chunks, strict=True))
        return _build_seed_messages(
            mix64(hashes),
            np.repeat(block["doc_id"].to_numpy(), counts),
            starts,
            n_buckets,
            key_bits,
        )

    # Sort by id so that documents are assigned to the same blocks when a task is retried.
    requests_df = map_chunks(
        docs.sortWithinPartitions("doc_id"),
        size_col,
        build_block_messages,
        _MESSAGE_SCHEMA,
        BLOCK_BYTES,
    )
    responses_df = map_groups(
        requests_df, "bucket", _resolve_shared_seeds, _MESSAGE_SCHEMA
    )
    return map_groups(
        responses_df, "block", _group_seeds_by_document, "doc_id long, seeds binary"
    )


def map_seeds(
    seeds_df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray, SharedSeeds], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk of documents, passing the chunk, each seed's row index and the decoded seeds in order."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["seeds"])
            counts = sums(
                data.view(_RUN_DTYPE)["length"], offsets // _RUN_DTYPE.itemsize
            )
            for chunk_slice in bounded_slices(counts, _SEED_BATCH_SIZE):
                seeds = SharedSeeds.of(
                    data[
                        offsets[chunk_slice.start] : offsets[chunk_slice.stop]
                    ].tobytes()
                )
                yield from func(batch[chunk_slice], owners(counts[chunk_slice]), seeds)

    return seeds_df.mapInArrow(process_batches, schema)


def _build_seed_messages(
    hashes: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
    n_buckets: int,
    key_bits: int,
) -> pa.RecordBatch:
    """Encode a block's first occurrence of each seed by bucket, plus one ``is_echo`` message linking duplicates to them."""
    block_id = ids[0] if len(ids) else 0
    order = _argsort_hashes(hashes)
    offsets = run_offsets(hashes[order])
    first_indices = order[offsets[:-1]]
    counts = np.diff(offsets)
    repeated = np.flatnonzero(counts > 1)
    n_duplicates = counts[repeated] - 1
    is_shared = ids[first_indices[repeated]] != ids[order[offsets[repeated + 1] - 1]]

    def encode_by_bucket(
        indices: np.ndarray, *extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        seed_hashes = hashes[indices]
        buckets = (seed_hashes >> 32).view(np.int64) * n_buckets >> 32
        keys = seed_hashes & ((1 << key_bits) - 1)
        return _encode_messages(
            buckets,
            block_id,
            [ids[indices] - block_id, starts[indices], keys, *extra_columns],
        )

    duplicates = order[concat_ranges(offsets[repeated] + 1, n_duplicates)]
    targets = np.repeat(first_indices[repeated], n_duplicates)
    pointers = [
        ids[duplicates] - block_id,
        starts[duplicates],
        ids[targets] - block_id,
        starts[targets],
    ]
    singleton_batch = encode_by_bucket(first_indices[counts == 1])
    repeated_batch = encode_by_bucket(
        first_indices[repeated], n_duplicates, is_shared.astype(np.int64)
    )
    return pa.concat_batches(
        [
            singleton_batch,
            repeated_batch,
            _encode_messages(block_id, block_id, pointers, block_id, is_echo=True),
        ]
    )


def _resolve_shared_seeds(parcels: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each block's shared seeds with their first occurrence and total count. ``is_echo`` messages pass through."""
    is_echo = parcels["is_echo"].to_numpy(zero_copy_only=False)
    yield parcels.filter(is_echo)
    for bucket, rows in _group_by_key(
        parcels["bucket"].to_numpy()[~is_echo], np.flatnonzero(~is_echo)
    ):
        block_ids, ids, starts, keys, n_duplicates, is_shared = _decode_messages(
            parcels.take(rows), 5
        )
        order = _argsort_hashes(mix64(keys))
        offsets = run_offsets(keys[order])
        shared_runs = np.flatnonzero(
            (np.diff(offsets) > 1) | (is_shared > 0)[order[offsets[:-1]]]
        )
        sizes = offsets[shared_runs + 1] - offsets[shared_runs]
        shared_indices, offsets, seed_indices = (
            order[concat_ranges(offsets[shared_runs], sizes)],
            np.cumsum(sizes) - sizes,
            owners(sizes),
        )
        block_ids = block_ids[shared_indices]
        ids = ids[shared_indices]
        starts = starts[shared_indices]
        source_ids, counts = np.minimum.reduceat(ids, offsets), np.add.reduceat(
            n_duplicates[shared_indices] + 1, offsets
        )
        source_starts = np.maximum.reduceat(
            starts * (ids == source_ids[seed_indices]), offsets
        )
        if len(shared_indices):
            min_source_id, order = source_ids.min(), np.argsort(block_ids)
            resolved = [
                column[seed_indices[order]]
                for column in (source_ids - min_source_id, source_starts, counts)
            ]
            yield _encode_messages(
                bucket,
                block_ids[order],
                [(ids - block_ids)[order], starts[order], *resolved],
                min_source_id,
            )


def _group_seeds_by_document(parcels: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Join each block's duplicate seeds to the resolved occurrences they reference, then group the seeds by document."""
    is_echo = parcels["is_echo"].to_numpy(zero_copy_only=False)
    for _, rows in _group_by_key(parcels["block"].to_numpy(), np.arange(len(parcels))):
        if is_echo[rows].all():
            continue
        resolved = _decode_messages(parcels.take(rows[~is_echo[rows]]), 5)[1:]
        duplicates = _decode_messages(parcels.take(rows[is_echo[rows]]), 4)[1:]
        all_ids = np.unique(np.concatenate([resolved[0], duplicates[0], duplicates[2]]))
        position_keys = _places(all_ids, *resolved[:2])
        target_keys = _places(all_ids, *duplicates[2:])
        order = np.argsort(position_keys)
        resolved = resolved.take(order, axis=1)
        position_keys = position_keys[order]
        match_indices = np.minimum(
            np.searchsorted(position_keys, target_keys), len(position_keys) - 1
        )
        duplicates = np.vstack([duplicates[:2], resolved[2:, match_indices]])[
            :, position_keys[match_indices] == target_keys
        ]
        order = np.argsort(
            np.append(position_keys, _places(all_ids, *duplicates[:2])), kind="stable"
        )
        ids, starts, source_ids, source_starts, counts = np.hstack(
            [resolved, duplicates]
        ).take(order, axis=1)

        offsets = run_offsets(
            ids,
            starts - np.arange(len(ids)),
            source_ids,
            source_starts - starts,
            counts,
        )
        first_indices = offsets[:-1]
        columns = [
            starts[first_indices],
            np.diff(offsets),
            source_starts[first_indices],
            source_ids[first_indices],
            counts[first_indices],
        ]
        doc_offsets = run_offsets(ids[first_indices])
        seeds = pack_sequences(np.rec.fromarrays(columns, _RUN_DTYPE), doc_offsets)
        yield pa.record_batch(
            {"doc_id": ids[first_indices[doc_offsets[:-1]]], "seeds": seeds}
        )


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort. A much faster value sort, with indices packed into the low bits, does most of the work."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def _places(all_ids: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(all_ids, ids) << 32 | starts


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    for start, stop in pairwise(run_offsets(keys[order])):
        yield int(keys[order[start]]), values[order[start:stop]]


def _encode_messages(
    buckets: np.ndarray | int,
    block_ids: np.ndarray | int,
    columns: list[np.ndarray],
    least_source: int = 0,
    is_echo: bool = False,
) -> pa.RecordBatch:
    """Encode one message per (bucket, block) run, packing each 64-bit column into the fewest bytes that fit its maximum.

    To keep messages small, callers pass the first column relative to the block id and the third relative to ``least_source``.
    """
    widths = bytes(
        max((int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8, 1)
        for column in columns
    )
    fields = [
        np.ndarray(len(column), f"V{width}", column, strides=8)
        for column, width in zip(columns, widths, strict=True)
    ]
    buckets, block_ids = (
        np.broadcast_to(values, len(columns[0])) for values in (buckets, block_ids)
    )
    offsets = run_offsets(buckets, block_ids)
    metadata = {
        "is_echo": is_echo,
        "least_source": least_source,
        "widths": int.from_bytes(widths, "little"),
    }
    return pa.record_batch(
        {"bucket": buckets[offsets[:-1]], "block": block_ids[offsets[:-1]]}
        | {name: np.full(len(offsets) - 1, value) for name, value in metadata.items()}
        | {"parcel": pack_sequences(np.rec.fromarrays(fields), offsets)}
    )


def _decode_messages(parcels: pa.RecordBatch, n_columns: int) -> np.ndarray:
    """Decode messages into each entry's block id followed by its columns. Missing columns default to 0."""
    tables = [np.empty((n_columns + 1, 0), np.int64)]
    for packed_widths, rows in _group_by_key(
        parcels["widths"].to_numpy(), np.arange(len(parcels))
    ):
        widths, (data, offsets) = packed_widths.to_bytes(
            n_columns, "little"
        ), flatten_bytes(parcels["parcel"].take(rows))
        counts = np.diff(offsets) // sum(widths)
        data = np.append(data, np.zeros(8, np.uint8))
        table = np.empty((n_columns + 1, counts.sum()), np.int64)
        for i, column in enumerate(table[1:].view(np.uint64)):
            unmasked = np.ndarray(
                len(column), np.uint64, data, sum(widths[:i]), sum(widths)
            )
            np.bitwise_and(unmasked, 256 ** widths[i] - 1, out=column)
        table[0] = np.repeat(parcels["block"].to_numpy()[rows], counts)
        table[1] += table[0]
        table[3] += np.repeat(parcels["least_source"].to_numpy()[rows], counts)
        tables.append(table)
    return np.hstack(tables)
