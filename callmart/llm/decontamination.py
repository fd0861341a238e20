"""Find exact and approximate benchmark matches in documents using q-gram filtering.

Every m-character substring of an item is a probe. A match with at most k edits shares at least m + 1 - q(k + 1)
q-grams with its probe, all on k + 1 adjacent diagonals. Shared q-grams are therefore counted in a sliding window along
each diagonal band, and only probes that reach this threshold are aligned. The filter has no false negatives
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length", 2006).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.llm.batches import make_chunked_udf, map_chunks, text_or_empty
from callmart.llm.hashing import KeyIndex, window_hashes
from callmart.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)
from callmart.llm.tables import unique_column_name
from callmart.llm.texts import all_characters, to_code_points, window_starts
from callmart.operators.frames import materialize, union_all
from callmart.operators.joins import sparse_lookup

_PASSAGES_SCHEMA = "array<struct<start: long, end: long, item_id: long, edits: long>>"
_HIT_BATCH_SIZE = 1 << 18
_BAND_BATCH_SIZE = 1 << 13
_PROBES_PER_SEGMENT = 1 << 10
# Sentinel that separates the texts in a chunk and never matches.
_PADDING = 0


@dataclass(frozen=True)
class BenchmarkMatchConfig:
    """Benchmark matching settings. Matching ignores case and treats each non-alphanumeric run as a single space.

    Every substring of ``probe_chars`` characters in an item is a probe. A shorter item is a single probe, and items
    under ``min_chars`` are skipped as too short to indicate contamination. A probe matches with up to ``error_rate``
    edits per character.
    """

    probe_chars: int = 72
    min_chars: int = 24
    error_rate: float = 0.09

    def __post_init__(self) -> None:
        if not (
            2 <= self.min_chars <= self.probe_chars and 0 <= self.error_rate <= 0.2
        ):
            raise ValueError(
                "Need 2 <= min_chars <= probe_chars and an error_rate from 0 to 0.2"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed for a probe of this length."""
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    @property
    def q(self) -> int:
        """The largest q for which any match shares at least two q-grams with its probe (one for very short probes)."""
        lengths = np.arange(self.min_chars, self.probe_chars + 1)
        return max(1, int(((lengths - 1) // (self.edit_budget(lengths) + 1)).min()))


def with_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: BenchmarkMatchConfig = BenchmarkMatchConfig(),
    text_col: str = "text",
    name: str = "passages",
    probes_per_pass: int = 30_000,
) -> DataFrame:
    """Add column ``name`` with the passages in each full text that match a ``benchmark`` item (``item_id``, ``text``).

    Overlapping matches of the same item are merged into one passage with ``start`` and ``end`` in code points,
    ``item_id``, and the ``edits`` of its best-matching probe. Passages are sorted by these fields. Null and empty texts
    or items produce no matches, and benchmark items are deduplicated. All input rows, including duplicates, are
    preserved along with their other columns. An existing column called ``name`` is overwritten.

    Each task holds about ``probes_per_pass * rule.probe_chars`` characters of benchmark text. A larger benchmark is
    split into blocks of that size, with one document scan per block. A single block needs no shuffle; multiple blocks
    shuffle little beyond the texts that have a match.
    """
    normalizer = _Normalizer(padding=int(rule.edit_budget(rule.probe_chars)) + 1)
    segments = materialize(_segment_benchmark(benchmark, rule, normalizer), "segments")
    n_chars = segments.agg(F.sum(F.length("segment"))).first()[0] or 1
    n_blocks = math.ceil(n_chars / (probes_per_pass * rule.probe_chars))

    def search_block(block: int) -> Column:
        block_segments = segments.filter(
            F.pmod(F.xxhash64("item_id", "segment"), F.lit(n_blocks)) == block
        ).toArrow()
        return make_chunked_udf(
            _ProbeIndex(block_segments, rule, normalizer).search, _PASSAGES_SCHEMA
        )(text_or_empty(text_col))

    if n_blocks == 1:
        return docs.withColumn(name, search_block(0))

    digest = F.sha2(text_or_empty(text_col), 256)
    join_key = unique_column_name(docs, f"{name}_digest")
    extra_col = unique_column_name(docs, f"{name}_further")
    scans = (
        docs.select(digest.alias(join_key), search_block(block).alias("found"))
        for block in range(1, n_blocks)
    )
    matches = union_all(
        materialize(scan.select(join_key, F.explode("found")), "matches")
        for scan in scans
    )
    passages_by_digest = materialize(
        matches.groupBy(join_key).agg(F.collect_set("col").alias(extra_col)), "passages"
    )
    joined = sparse_lookup(
        docs.withColumn(join_key, digest), passages_by_digest, [join_key]
    ).withColumn(name, search_block(0))
    all_passages = F.concat(name, F.coalesce(extra_col, F.array()))
    return joined.withColumn(name, _merge_overlaps(all_passages)).drop(
        join_key, extra_col
    )


class _Normalizer:
    """Lowercases text and collapses each run of separators after a word into a single space."""

    def __init__(self, padding: int) -> None:
        self._padding = padding
        self._is_in_word = np.char.isalnum(all_characters())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded, normalized symbols, each symbol's original code point position, and the text offsets."""
        suffix = chr(_PADDING) * self._padding
        code_points, offsets = to_code_points(
            [text + suffix for text in pc.utf8_lower(texts).to_pylist()]
        )
        is_alnum = self._is_in_word[code_points]
        symbols = np.where(is_alnum, code_points, np.uint32(ord(" ")))
        keep_mask = is_alnum | np.roll(is_alnum, 1)
        padding_idx = concat_ranges(
            offsets[1:] - self._padding, np.full(len(texts), self._padding)
        )
        symbols[padding_idx], keep_mask[padding_idx] = _PADDING, True
        raw_positions = np.flatnonzero(keep_mask)
        return symbols[raw_positions], raw_positions, offsets


def _segment_benchmark(
    benchmark: DataFrame, rule: BenchmarkMatchConfig, normalizer: _Normalizer
) -> DataFrame:
    """Normalize items and split long ones into overlapping segments so that every probe fits within one segment."""

    def split_items(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols, raw_positions, offsets = normalizer(batch["text"])
        row_indices, segments = [], []
        for row_idx, item_symbols in enumerate(
            np.split(symbols, np.searchsorted(raw_positions, offsets[1:-1]))
        ):
            item = (
                item_symbols.tobytes().decode("utf-32-le").rstrip(f" {chr(_PADDING)}")
            )
            last_probe_start = max(len(item) - rule.probe_chars, 0)
            for start in (
                range(0, last_probe_start + 1, _PROBES_PER_SEGMENT)
                if len(item) >= rule.min_chars
                else []
            ):
                row_indices.append(row_idx)
                segments.append(
                    item[start : start + _PROBES_PER_SEGMENT + rule.probe_chars - 1]
                )
        item_ids = batch["item_id"].take(pa.array(row_indices, pa.int64()))
        return pa.record_batch(
            {"item_id": item_ids, "segment": pa.array(segments, pa.string())}
        )

    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    return map_chunks(
        items, "text", split_items, "item_id long, segment string"
    ).distinct()


class _ProbeIndex:
    """Inverted q-gram index over one block of benchmark segments, used to search texts for their probes."""

    def __init__(
        self, segments: pa.Table, rule: BenchmarkMatchConfig, normalizer: _Normalizer
    ) -> None:
        self._normalizer = normalizer
        self._q = rule.q
        self._probe_chars = rule.probe_chars
        self._longest = _PROBES_PER_SEGMENT + rule.probe_chars
        self._band = int(rule.edit_budget(rule.probe_chars)) + 1
        encoded_ids = (
            segments["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self._item_ids = encoded_ids.dictionary
        self._items = encoded_ids.indices.to_numpy().astype(np.int64)
        self._symbols, self._starts = to_code_points(segments["segment"].to_pylist())
        self._lengths = np.minimum(np.diff(self._starts), rule.probe_chars)
        self._last_probes = np.diff(self._starts) - self._lengths
        self._budgets = rule.edit_budget(self._lengths)
        self._bounds = self._lengths + 1 - self._q * (self._budgets + 1)

        starts, counts = window_starts(self._starts, self._q)
        gram_hashes = window_hashes(self._symbols, self._q)[starts]
        segment_idx = owners(counts)
        order = np.argsort(gram_hashes)
        self._postings = run_offsets(gram_hashes[order]).astype(np.int32)
        self._grams = KeyIndex(gram_hashes[order][self._postings[:-1]])
        self._posted_segments = segment_idx[order].astype(np.int32)
        self._posted_offsets = (starts - self._starts[segment_idx])[order].astype(
            np.int32
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matching passages for each text."""
        symbols, raw_positions, text_offsets = self._normalizer(texts)
        matches = [np.empty((4, 0), np.int64)]
        for segments, probes, bands in self._filter(symbols):
            for batch in bounded_slices(
                np.ones(len(probes), np.int64), _BAND_BATCH_SIZE
            ):
                matches.extend(
                    self._align(symbols, segments[batch], probes[batch], bands[batch])
                )
        segments, starts, ends, edits = np.concatenate(matches, axis=1)

        # A match may extend into the padding, but its midpoint always falls inside its text.
        bounds = np.searchsorted(raw_positions, text_offsets)
        text_idx = np.searchsorted(bounds, (starts + ends) // 2, "right") - 1
        starts, ends = np.maximum(starts, bounds[text_idx]), np.minimum(
            ends, bounds[text_idx + 1] - self._band
        )

        order = np.lexsort((starts, self._items[segments]))
        items, text_idx, starts, ends, edits = (
            a[order] for a in (self._items[segments], text_idx, starts, ends, edits)
        )
        running_max_end = np.maximum.accumulate(items * len(symbols) + ends)
        first_idx = np.flatnonzero(
            items * len(symbols) + starts > np.append(-1, running_max_end)[:-1]
        )
        text_starts = text_offsets[text_idx[first_idx]]
        passages = pa.table(
            {
                "text": text_idx[first_idx],
                "start": raw_positions[starts[first_idx]] - text_starts,
                "end": raw_positions[np.maximum.reduceat(ends, first_idx) - 1]
                + 1
                - text_starts,
                "item_id": self._item_ids.take(items[first_idx]),
                "edits": np.minimum.reduceat(edits, first_idx),
            }
        )
        ordered = passages.sort_by(
            [(key, "ascending") for key in passages.column_names],
            null_placement="at_start",
        )
        fields = ordered.drop_columns("text")
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in fields], fields.column_names
        )
        counts = np.bincount(text_idx[first_idx], minlength=len(texts))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), structs
        )

    def _filter(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (segment, offset, band) for probes with enough q-gram hits in a band and the next one combined."""
        gram_ids = self._grams.find(window_hashes(symbols, self._q))
        positions = np.flatnonzero(gram_ids != self._grams.missing)
        posting_starts = self._postings[gram_ids[positions]]
        counts = self._postings[gram_ids[positions] + 1] - posting_starts
        n_bands = (len(symbols) + self._longest) // self._band + 2
        for batch in bounded_slices(counts, _HIT_BATCH_SIZE):
            # Overlap with the next batch so that every match starting in this one is fully covered.
            overlap_end = positions[batch.stop - 1] + self._probe_chars + self._band
            batch = slice(batch.start, np.searchsorted(positions, overlap_end))
            hits = concat_ranges(posting_starts[batch], counts[batch])
            offsets = self._posted_offsets[hits]
            diagonals = (
                np.repeat(positions[batch] + self._longest, counts[batch]) - offsets
            )
            bins = (
                self._posted_segments[hits] * np.int64(n_bands)
                + diagonals // self._band
            )
            bins, offsets = np.divmod(
                np.sort(bins * self._longest + offsets), self._longest
            )
            runs = run_offsets(bins)
            bins, hit_counts = bins[runs[:-1]], np.diff(runs)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(bins) == 1)
            candidates = np.flatnonzero(hit_counts >= self._bounds[bins // n_bands])
            segments, bands = np.divmod(bins[candidates], n_bands)
            band_idx, probes = self._slide(
                segments,
                hit_counts[candidates],
                offsets[concat_ranges(runs[candidates], hit_counts[candidates])],
            )
            yield segments[band_idx], probes, bands[band_idx]

    def _slide(
        self, segments: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Slide a window over each band's q-gram offsets and return (band, offset) for probes with enough hits."""
        band_idx = owners(counts)
        segments = segments[band_idx]
        band_starts = band_idx * self._longest
        positions = np.sort(band_starts + offsets)
        last_idx = np.arange(len(positions)) + self._bounds[segments] - 1
        starts = np.maximum(
            positions.take(last_idx, mode="clip") + self._q - self._lengths[segments],
            band_starts,
        )
        stops = np.minimum(positions, band_starts + self._last_probes[segments]) + 1
        has_enough_hits = (last_idx < lengths_to_offsets(counts)[band_idx + 1]) & (
            starts < stops
        )
        starts = starts[has_enough_hits]
        stops = stops[has_enough_hits]
        starts[1:] = np.maximum(starts[1:], stops[:-1])
        return np.divmod(concat_ranges(starts, stops - starts), self._longest)

    def _align(
        self,
        symbols: np.ndarray,
        segments: np.ndarray,
        probes: np.ndarray,
        bands: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield (segment, start, end, edits) for each probe's best banded alignment, if it is within the edit budget.

        The dynamic program is vectorized across bands and advances one probe character at a time. Each cell is encoded
        as ``edits * width + start_diagonal``.
        """
        width = 3 * self._band
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        band_starts = (bands - 1) * self._band - self._longest + probes
        probe_starts = self._starts[segments] + probes
        cells = np.repeat(diagonals, len(probes), axis=1)
        row = 0
        while len(segments):
            text_symbols = symbols.take(band_starts + row + diagonals, mode="wrap")
            next_cells = cells + np.int32(width) * (
                text_symbols != self._symbols[probe_starts + row]
            )
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - width * diagonals)
                + width * diagonals
            )
            row += 1

            edits, start_diagonal = np.divmod(cells.min(axis=0), width)
            within_budget = edits <= self._budgets[segments]
            is_done = within_budget & (self._lengths[segments] == row)
            if is_done.any():
                ends = band_starts + row + width - 1 - cells[::-1].argmin(axis=0)
                yield np.stack([segments, band_starts + start_diagonal, ends, edits])[
                    :, is_done
                ]
            active = within_budget & ~is_done
            segments = segments[active]
            probe_starts = probe_starts[active]
            band_starts = band_starts[active]
            cells = cells[:, active]


def _merge_overlaps(passages: Column) -> Column:
    """Merge overlapping passages of the same item across passes, giving the same result as a single pass."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        def overlaps(existing: Column) -> Column:
            return existing["item_id"].eqNullSafe(passage["item_id"]) & (
                existing["end"] >= passage["start"]
            )

        def extend_if_overlapping(existing: Column) -> Column:
            extended = existing.withField(
                "end", F.greatest(existing["end"], passage["end"])
            )
            merged = extended.withField(
                "edits", F.least(existing["edits"], passage["edits"])
            )
            return F.when(overlaps(existing), merged).otherwise(existing)

        appended = F.array_append(acc, passage)
        return F.when(
            F.exists(acc, overlaps), F.transform(acc, extend_if_overlapping)
        ).otherwise(appended)

    return F.sort_array(
        F.aggregate(
            F.sort_array(passages), F.array().cast(_PASSAGES_SCHEMA), merge_passage
        )
    )
