"""Removal of exact and near-duplicate passages that already appear in a document with a smaller id.

1. Every word k-mer is a seed. Each seed is joined only to its first occurrence in the corpus, so the number of
   matches is linear rather than quadratic in the number of documents that share a passage.
2. The seed matches of each document pair are chained, and the words along each chain are aligned.
3. When seeds occur three or more times, their first occurrences may be too scattered to form a chain. In those regions,
   every passage-length window not covered by an exact alignment is also a seed, so no exact duplicate is missed.
4. Seeds near words that are still unresolved are joined to all of their earlier occurrences. Two documents are aligned
   there if they share two seeds a passage length apart, and enough words to form a new passage.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from callmart.llm.batches import make_chunked_udf, map_chunks, text_or_empty
from callmart.llm.chaining import (
    FragmentBatch,
    PassageMatchConfig,
    align_chains,
    chain_pairs,
    merge_seed_matches,
)
from callmart.llm.excerpts import Excerpts
from callmart.llm.expressions import replace_spans
from callmart.llm.hashing import window_hashes
from callmart.llm.occurrences import SharedSeeds, map_seeds, shared_seeds
from callmart.llm.ragged import lengths_to_offsets, owners, concat_ranges, run_offsets
from callmart.llm.tables import deduplicate_by_id
from callmart.llm.texts import (
    TokenizedTexts,
    flatten_bytes,
    pack_sequences,
    window_starts,
)
from callmart.llm.unsettled import (
    ALIGNMENT_SCHEMA,
    find_additional_passages,
    find_candidate_regions,
    with_known_passages,
)
from callmart.operators.frames import materialize, union_all
from callmart.operators.joins import is_small, sparse_lookup, split_by_keys

_WORD_BYTES = 4
_TEXT_BYTES_PER_WORD = 6
# Short seeds only generate candidates, which alignment verifies word by word. About one seed in a billion collides.
_SHORT_SEED_BITS = 48
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHAINS_SCHEMA = "doc_id long, source_id long, start int, end int, source_start int, source_end int, links binary"
_PASSAGES_SCHEMA = (
    "array<struct<start: int, end: int, n_words: int, source_id: long, edits: int>>"
)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages from ``text`` that appear in a document with a smaller ``doc_id``, listing them in ``passages``.

    Passages are sorted and non-overlapping. Each has ``start`` and ``end`` as code point offsets in the original text,
    ``n_words``, and the ``source_id`` and ``edits`` of its longest alignment. ``shares_passage`` is true if a document
    contains a duplicate passage or is the source of one. Repeats within a single document are ignored.

    Null, empty and short texts are unchanged, as are rows with a null id. Rows are deduplicated by id, keeping the
    lexicographically greatest text. Other columns are preserved, but existing ``passages`` and ``shares_passage``
    columns are overwritten.
    """
    docs = deduplicate_by_id(docs).drop("passages")
    texts = docs.dropna(subset="doc_id").select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    with _eager_shuffle_cleanup(docs.sparkSession):
        passages = materialize(
            _merge_overlaps(_find_alignments(texts, rule)), "stretches"
        )
    source_ids = passages.select(
        F.explode("passages.source_id").alias("doc_id")
    ).distinct()
    lookup = passages.join(source_ids, "doc_id", "full").withColumn(
        "passages", F.coalesce("passages", F.array())
    )

    lookup = materialize(lookup, "sharing")
    if is_small(lookup):
        joined = docs.join(
            F.broadcast(lookup), docs["doc_id"] == lookup["doc_id"], "left"
        ).drop(lookup["doc_id"])
    else:
        joined = sparse_lookup(docs, lookup, ["doc_id"])
    annotated = joined.withColumns(
        {
            "shares_passage": F.col("passages").isNotNull(),
            "passages": _to_code_point_offsets(),
        }
    )
    return annotated.withColumn(
        "text", replace_spans(F.col("text"), F.col("passages"), "")
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as its result is materialized, to limit disk usage."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_alignments(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Find possibly overlapping passages: ``doc_id``, ``source_id``, ``start`` and ``end`` in words, and ``edits``."""
    seeds = materialize(_find_shared_short_seeds(texts, rule), "shared-seeds")
    chains = materialize(_build_candidate_chains(seeds, rule), "chains")
    windows = materialize(_find_frequent_seed_windows(seeds, rule), "crowded")

    words = _get_hashed_words(
        texts, chains, chains[["source_id"]].toDF("doc_id"), windows
    )
    alignments = materialize(_align_passages(chains, words, rule), "aligned")

    exact_by_doc = alignments.where(F.col("edits") == 0).groupBy("doc_id")
    exact_spans = exact_by_doc.agg(
        F.collect_list(F.struct("start", "end")).alias("settled")
    )
    pending = (
        split_by_keys(words, windows, ["doc_id"])[0]
        .join(windows, "doc_id")
        .join(exact_spans, "doc_id", "left")
    )
    n_windows = (
        windows.select(F.inline("windows"))
        .agg(F.sum(F.col("stop") - F.col("first")))
        .first()[0]
        or 0
    )
    passages = materialize(
        alignments.union(_match_exact_windows(pending, n_windows, rule)), "found"
    )

    annotated_seeds = materialize(with_known_passages(seeds, passages), "seeded")
    regions = materialize(find_candidate_regions(annotated_seeds, rule), "sites")
    return passages.union(
        find_additional_passages(
            regions, annotated_seeds, _get_hashed_words(texts, regions), rule
        )
    )


def _get_hashed_words(texts: DataFrame, *id_tables: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of each document whose id appears in any of ``id_tables``."""
    matched_texts, _ = split_by_keys(
        texts, union_all(table[["doc_id"]] for table in id_tables), ["doc_id"]
    )
    pack_words = make_chunked_udf(
        lambda chunk: pack_sequences(*_hash_words(chunk)), "binary"
    )
    return materialize(
        matched_texts.select("doc_id", pack_words("text").alias("words")), "words"
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts, fold_case=True)
    return words.hashes().astype(np.uint32), words.text_offsets


def _find_shared_short_seeds(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    def extract_seeds(
        docs: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, offsets = _hash_words(docs["text"])
        starts, counts = window_starts(offsets, rule.seed_words)
        return (
            window_hashes(words, rule.seed_words)[starts],
            starts - np.repeat(offsets[:-1], counts),
            counts,
        )

    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return shared_seeds(
        texts, "text", extract_seeds, n_bytes // _TEXT_BYTES_PER_WORD, _SHORT_SEED_BITS
    )


def _build_candidate_chains(
    doc_seeds: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Chain each document's seed matches with every source that has the first occurrence of enough of its seeds."""

    def build_chains(
        docs: pa.RecordBatch, rows: np.ndarray, seeds: SharedSeeds
    ) -> Iterator[pa.RecordBatch]:
        doc_ids = docs["doc_id"].to_numpy()[rows]
        order = np.flatnonzero(seeds.source_id < doc_ids)
        order = order[np.lexsort((seeds.source_id[order], rows[order]))]
        pair_offsets = run_offsets(rows[order], seeds.source_id[order])
        sizes = np.diff(pair_offsets) * (
            np.diff(pair_offsets) >= rule.fewest_shared(rule.seed_words)
        )
        hits = order[concat_ranges(pair_offsets[:-1], sizes)]
        fragments = merge_seed_matches(
            owners(sizes), seeds.start[hits], seeds.source_start[hits], rule.seed_words
        )
        links, offsets = _group_nearby_chains(
            chain_pairs(fragments, rule.gap_cost), 2 * rule.min_words
        )

        first_hits = order[pair_offsets[links.pair[offsets[:-1]]]]
        reducers = {
            "start": np.minimum,
            "end": np.maximum,
            "source_start": np.minimum,
            "source_end": np.maximum,
        }
        spans = {
            name: reducer.reduceat(getattr(links, name), offsets[:-1])
            for name, reducer in reducers.items()
        }
        yield pa.record_batch(
            {"doc_id": doc_ids[first_hits], "source_id": seeds.source_id[first_hits]}
            | {name: positions.astype(np.int32) for name, positions in spans.items()}
            | {
                "links": pack_sequences(
                    np.stack(links[1:], axis=1, dtype=np.int32), 4 * offsets
                )
            }
        )

    return map_seeds(doc_seeds, build_chains, _CHAINS_SCHEMA)


def _group_nearby_chains(
    links: FragmentBatch, max_gap: int
) -> tuple[FragmentBatch, np.ndarray]:
    """Group chains that are close together in both documents, so they can share the same excerpts."""
    chain_offsets = run_offsets(links.chain)
    first_links = links.only(chain_offsets[:-1])
    last_links = links.only(chain_offsets[1:] - 1)
    groups, n_groups = first_links.pair.copy(), -1
    while n_groups < (n_groups := len(np.unique(groups))):
        for starts, ends in (
            (first_links.start, last_links.end),
            (first_links.source_start, last_links.source_end),
        ):
            starts = groups << 32 | starts
            ends = groups << 32 | ends
            order = np.argsort(starts)
            groups[order[:1]] = 0
            groups[order[1:]] = np.cumsum(
                starts[order[1:]] > np.maximum.accumulate(ends[order[:-1]]) + max_gap
            )
    groups = np.repeat(groups, np.diff(chain_offsets))
    order = np.argsort(groups, kind="stable")
    return links.only(order), run_offsets(groups[order])


def _align_passages(
    chains: DataFrame, words: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Align the chains and return the resulting passages, along with the exact matches inside them.

    Only an excerpt of the words around each chain is passed downstream, to limit data transfer.
    """
    margin = rule.min_words

    def with_excerpt(
        df: DataFrame, id_col: str, start_col: str, end_col: str
    ) -> DataFrame:
        offset = F.greatest(F.col(start_col) - margin, F.lit(0))
        excerpt = F.substring(
            "words",
            offset * _WORD_BYTES + 1,
            (F.col(end_col) + margin - offset) * _WORD_BYTES,
        )
        matched_words, _ = split_by_keys(words.toDF(id_col, "words"), chains, [id_col])
        joined = df.join(matched_words, id_col).withColumns(
            {start_col: offset, f"{start_col}_excerpt": excerpt}
        )
        return joined.select(*df.columns, f"{start_col}_excerpt").drop(end_col)

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(
            pa.concat_arrays([batch["start_excerpt"], batch["source_start_excerpt"]])
        )
        target = offsets[: len(batch) + 1] // _WORD_BYTES
        source = offsets[len(batch) :] // _WORD_BYTES
        shift = target[:-1] - batch["start"].to_numpy()
        source_shift = source[:-1] - batch["source_start"].to_numpy()
        link_bytes, offsets = flatten_bytes(batch["links"])
        chain_ids, starts, source_starts, lengths = (
            link_bytes.view(np.int32).reshape(-1, 4).T
        )
        row = owners(np.diff(offsets) // (4 * chain_ids.itemsize))
        links = FragmentBatch(
            row,
            row << 32 | chain_ids,
            starts + shift[row],
            source_starts + source_shift[row],
            lengths,
        )
        bounds = np.stack([target[row], target[row + 1], source[row], source[row + 1]])
        row, starts, ends, edits = align_chains(
            Excerpts(data.view(np.uint32)), links, bounds, rule, margin
        )
        ids = {name: batch[name].take(row) for name in ("doc_id", "source_id")}
        spans = {
            "start": starts - shift[row],
            "end": ends - shift[row],
            "edits": edits.astype(np.int32),
        }
        return pa.record_batch(ids | spans)

    excerpts = with_excerpt(
        with_excerpt(chains, "doc_id", "start", "end"),
        "source_id",
        "source_start",
        "source_end",
    )
    return map_chunks(excerpts, "start_excerpt", align_batch, ALIGNMENT_SCHEMA)


def _find_frequent_seed_windows(
    doc_seeds: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Find runs of passage-length ``windows`` where all seeds are shared and at least one occurs more than twice."""
    lag = rule.seeds_per_passage - 1

    def select_windows(
        docs: pa.RecordBatch, rows: np.ndarray, seeds: SharedSeeds
    ) -> Iterator[pa.RecordBatch]:
        positions = rows << 32 | seeds.start
        frequent_cumsum = lengths_to_offsets(seeds.occurrences > 2)
        selected = np.flatnonzero(
            positions[lag:] - positions[: max(len(positions) - lag, 0)] == lag
        )
        selected = selected[
            frequent_cumsum[selected + lag + 1] > frequent_cumsum[selected]
        ]
        runs = run_offsets(positions[selected] - np.arange(len(selected)))
        rows = rows[selected[runs[:-1]]]
        starts = seeds.start[selected[runs[:-1]]]
        windows = pa.StructArray.from_arrays(
            [starts, starts + np.diff(runs)], ["first", "stop"]
        )
        offsets = run_offsets(rows).astype(np.int32)
        windows_by_doc = pa.ListArray.from_arrays(offsets, windows)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(rows[offsets[:-1]]),
                "windows": windows_by_doc,
            }
        )

    return map_seeds(
        doc_seeds,
        select_windows,
        "doc_id long, windows array<struct<first: long, stop: long>>",
    )


def _match_exact_windows(
    candidates: DataFrame, n_windows: int, rule: PassageMatchConfig
) -> DataFrame:
    """Return the ``windows`` that appear in an earlier document, as passages sourced from their first occurrence.

    Windows inside a ``settled`` span are skipped: they are known duplicates, so they cannot be a first occurrence.
    """

    def extract_seeds(
        docs: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(docs["words"])
        words = data.view(np.uint32)
        offsets = offsets // _WORD_BYTES
        is_seed = np.zeros(len(words), bool)
        for name, end_trim in (("windows", 0), ("settled", rule.min_words - 1)):
            span_starts, span_ends = (
                field.to_numpy() for field in docs[name].flatten().flatten()
            )
            text_starts = offsets[docs[name].value_parent_indices().to_numpy()]
            is_seed[
                concat_ranges(
                    text_starts + span_starts, span_ends - span_starts - end_trim
                )
            ] = (name == "windows")
        starts = np.flatnonzero(is_seed)
        counts = np.diff(np.searchsorted(starts, offsets))
        return (
            window_hashes(words, rule.min_words)[starts],
            starts - np.repeat(offsets[:-1], counts),
            counts,
        )

    def to_alignments(
        docs: pa.RecordBatch, rows: np.ndarray, seeds: SharedSeeds
    ) -> Iterator[pa.RecordBatch]:
        ids = {"doc_id": docs["doc_id"].to_numpy()[rows], "source_id": seeds.source_id}
        spans = {
            "start": seeds.start,
            "end": seeds.start + rule.min_words,
            "edits": np.zeros(len(rows), np.int32),
        }
        yield pa.record_batch(ids | spans).filter(ids["source_id"] < ids["doc_id"])

    return map_seeds(
        shared_seeds(candidates, "words", extract_seeds, n_windows),
        to_alignments,
        ALIGNMENT_SCHEMA,
    )


def _merge_overlaps(passages: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    max_end = F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    flagged = passages.withColumn(
        "opens", F.when(max_end.isNull() | (F.col("start") > max_end), F.col("start"))
    )
    longest = F.min(
        F.struct(
            (F.col("start") - F.col("end")).alias("shortness"), "source_id", "edits"
        )
    )
    merged_spans = (
        flagged.withColumn("first", F.max("opens").over(window_spec))
        .groupBy("doc_id", "first")
        .agg(F.max("end").alias("stop"), longest.alias("longest"))
    )
    span = F.struct("first", "stop", "longest.source_id", "longest.edits")
    return merged_spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("passages")
    )


def _to_code_point_offsets() -> Column:
    """Convert ``passages`` from word offsets to code point offsets. Texts without passages are not sent to Python."""
    result_type = to_arrow_type(DataType.fromDDL(_PASSAGES_SCHEMA))

    def convert_spans(text: str, spans: list[dict]) -> list[tuple]:
        is_in_word = ~np.isin(
            np.frombuffer(text.encode("utf-32-le"), np.uint32),
            list(whitespace.encode()),
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        span_values = (span.values() for span in spans)
        return [
            (starts[first], ends[stop - 1], stop - first, *metadata)
            for first, stop, *metadata in span_values
        ]

    @F.arrow_udf(_PASSAGES_SCHEMA)
    def convert_batch(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = zip(texts, passages.to_pylist(), strict=True)
        return pa.array(
            [
                convert_spans(text.as_py(), spans) if spans else []
                for text, spans in rows
            ],
            result_type,
        )

    return convert_batch.asNondeterministic()(
        F.when(F.size("passages") > 0, text_or_empty("text")), "passages"
    )
