"""Find passages that first-occurrence matching misses because earlier documents contain fragments of them.

A *query* document (``is_seeker``) has two seeds a passage length apart that no single span of known passages covers.
A *source* is an earlier document containing both. Document pairs are never materialized as rows. Instead, each side
shuffles a *region*, the words around the rarer seed, to a group keyed by the earliest source, and large groups are
split into tiles. Within a tile, sources are pruned before alignment if they share too few words to form a passage or
could only match passages already known for the query.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.llm.batches import map_groups, map_rows
from callmart.llm.chaining import (
    FragmentBatch,
    PassageMatchConfig,
    align_chains,
    chain_pairs,
    merge_seed_matches,
    find_maximal_spans,
)
from callmart.llm.excerpts import Excerpts
from callmart.llm.hashing import mix64, window_hashes
from callmart.llm.occurrences import SharedSeeds, map_seeds
from callmart.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    sums,
)
from callmart.llm.texts import flatten_bytes
from callmart.operators.frames import materialize
from callmart.operators.joins import sparse_lookup, split_by_keys

ALIGNMENT_SCHEMA = "doc_id long, source_id long, start long, end long, edits int"
SITES_PER_BLOCK = 512

# Seeds whose first occurrences fall in the same bucket of this many words are looked up as one anchor.
_ANCHOR_WORDS = 64
# Longer regions are split into chunks that overlap by the alignment reach.
_REGION_WORDS = 1 << 10
_HASH_SLOTS = 1 << 15
_CELLS_PER_BATCH = 1 << 20
_LINKS_PER_BATCH = 1 << 14
_REGION_SCHEMA = (
    "tiles array<long>, doc_id long, is_seeker boolean, offset long, first long, last long, "
    "words binary, occurrences binary, known binary"
)


def with_known_passages(shared_seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``known`` to each document's shared seeds: a flat array of start, end, source ID and edits per passage."""
    flat_passages = F.flatten(
        F.collect_list(F.array("start", "end", "source_id", "edits"))
    )
    return shared_seeds.join(
        passages.groupBy("doc_id").agg(flat_passages.alias("known")), "doc_id", "left"
    )


def find_candidate_regions(doc_seeds: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return each region's ``doc_id``, ``group``, ``is_seeker`` flag, and ``first`` and ``last`` seed positions."""

    def build_anchor_pairs(docs: DataFrame, is_seeker: bool) -> DataFrame:
        generate_pairs = partial(_generate_anchor_pairs, rule=rule, is_seeker=is_seeker)
        pairs = map_seeds(
            docs, generate_pairs, "key long, doc_id long, first long, last long"
        )
        return pairs.withColumn("is_seeker", F.lit(is_seeker))

    query_pairs = materialize(build_anchor_pairs(doc_seeds, True), "sought")
    source_pairs = materialize(
        split_by_keys(
            build_anchor_pairs(doc_seeds.drop("known"), False), query_pairs, ["key"]
        )[0],
        "held",
    )
    all_pairs = query_pairs.union(source_pairs)
    is_query = F.col("is_seeker")
    doc_id = F.col("doc_id")
    min_source_id = F.min(F.when(~is_query, doc_id))
    max_query_id = F.max(F.when(is_query, doc_id))
    key_bounds = all_pairs.groupBy("key").agg(
        min_source_id.alias("group"), max_query_id.alias("last_seeker")
    )
    matched = sparse_lookup(
        all_pairs,
        materialize(key_bounds.filter(F.col("group") < F.col("last_seeker")), "met"),
        ["key"],
        "inner",
    )
    candidates = matched.filter(
        F.when(is_query, doc_id > F.col("group")).otherwise(
            doc_id < F.col("last_seeker")
        )
    )

    partition_cols = ["doc_id", "group", "is_seeker"]
    window = Window.partitionBy(*partition_cols).orderBy("first")
    merge_limit = (
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + 2 * rule.reach
    )
    return (
        candidates.withColumn(
            "opens",
            F.when(
                merge_limit.isNull() | (F.col("first") > merge_limit), F.col("first")
            ),
        )
        .withColumn("opened", F.max("opens").over(window))
        .groupBy(*partition_cols, "opened")
        .agg(F.max("last").alias("last"))
        .withColumn(
            "first", F.explode(F.sequence("opened", "last", F.lit(_REGION_WORDS)))
        )
        .select(
            *partition_cols,
            "first",
            F.least("last", F.col("first") + (_REGION_WORDS - 1)).alias("last"),
        )
    )


def find_additional_passages(
    regions: DataFrame, doc_seeds: DataFrame, words: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Find passages shared by each group's queries and sources that add to the known passages."""

    def count_blocks(condition: Column) -> Column:
        return F.floor(F.count_if(condition) / SITES_PER_BLOCK) + 1

    def extract_regions(
        doc_id: int,
        doc_regions: list[dict],
        doc_words: bytes,
        seeds: bytes,
        known: list | None,
    ) -> Iterator[tuple]:
        word_hashes = np.frombuffer(doc_words, np.uint32)
        passages = np.array(known or [], np.int64).reshape(-1, 4)
        shared_seeds = SharedSeeds.of(seeds)
        occurrences = np.zeros(len(word_hashes), np.int64)
        occurrences[shared_seeds.start] = shared_seeds.occurrences * (
            shared_seeds.source_id < doc_id
        )
        for tiles, is_seeker, first, last in (
            region.values() for region in doc_regions
        ):
            low = max(first - rule.reach, 0)
            high = last + rule.seed_words + rule.reach
            query_fields = (b"", b"")
            if is_seeker:
                overlapping = passages[
                    (passages[:, 0] < high) & (passages[:, 1] > low)
                ] - (low, low, 0, 0)
                query_fields = occurrences[low:high].tobytes(), overlapping.tobytes()
            yield tiles, doc_id, is_seeker, low, first - low, last - low, word_hashes[
                low:high
            ].tobytes(), *query_fields

    def search_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = run_offsets(batch["tile"].to_numpy())
        for chunk in bounded_slices(np.diff(offsets), 2 * SITES_PER_BLOCK):
            yield _TileIndex(
                batch[offsets[chunk.start] : offsets[chunk.stop]], rule
            ).passages()

    is_query = F.col("is_seeker")
    region_hash = F.xxhash64("doc_id", "first")
    grid_sizes = regions.groupBy("group").agg(
        count_blocks(is_query).alias("rows"), count_blocks(~is_query).alias("columns")
    )
    row = F.pmod(region_hash, "rows")
    column = F.pmod(region_hash, "columns")
    replica_indices = F.sequence(
        F.lit(0), F.when(is_query, F.col("columns")).otherwise(F.col("rows")) - 1
    )
    tiles = F.transform(
        replica_indices,
        lambda idx: F.when(is_query, F.xxhash64("group", row, idx)).otherwise(
            F.xxhash64("group", idx, column)
        ),
    )
    region_list = F.collect_list(
        F.struct(tiles.alias("tiles"), "is_seeker", "first", "last")
    ).alias("sites")
    docs = (
        regions.join(grid_sizes, "group")
        .groupBy("doc_id")
        .agg(region_list)
        .join(words, "doc_id")
        .join(doc_seeds, "doc_id")
    )
    tiled_regions = (
        map_rows(docs, "words", extract_regions, _REGION_SCHEMA)
        .withColumn("tile", F.explode("tiles"))
        .drop("tiles")
    )
    return map_groups(tiled_regions, "tile", search_tiles, ALIGNMENT_SCHEMA)


def _generate_anchor_pairs(
    docs: pa.RecordBatch,
    rows: np.ndarray,
    seeds: SharedSeeds,
    rule: PassageMatchConfig,
    is_seeker: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a join key for each pair of anchors a passage length apart.

    ``first`` and ``last`` bound the anchor's seeds that are within ``rule.reach`` of its partner.
    """
    doc_ids = docs["doc_id"].to_numpy()
    if is_seeker:
        has_source = seeds.source_id < doc_ids[rows]
        rows, seeds = rows[has_source], seeds.only(has_source)
    positions = rows << 32 | seeds.start
    source_buckets = seeds.source_start // _ANCHOR_WORDS
    span_ids = np.full(len(positions), -1)
    is_dense = _is_dense(positions, rule)
    if is_seeker:
        known = docs["known"].flatten().to_numpy() + (
            docs["known"].value_parent_indices().to_numpy() << 32
        )
        span_ids = _find_covering_spans(positions, known[::4], known[1::4], rule)

    offsets = run_offsets(
        positions - np.arange(len(positions)),
        seeds.source_id,
        source_buckets,
        span_ids,
        is_dense,
    )
    run_starts = offsets[:-1]
    firsts = positions[offsets[:-1]]
    lasts = positions[offsets[1:] - 1]
    anchor_hashes = mix64(
        mix64(seeds.source_id[run_starts]) + source_buckets[run_starts].view(np.uint64)
    )
    span_ids = span_ids[run_starts]
    min_freq, max_freq = (
        ufunc.reduceat(seeds.occurrences, run_starts)
        for ufunc in (np.minimum, np.maximum)
    )
    lows = np.searchsorted(lasts, firsts - rule.reach)
    counts = (np.searchsorted(firsts, lasts + rule.reach, "right") - lows) * is_dense[
        run_starts
    ]
    for chunk in bounded_slices(counts, _CELLS_PER_BATCH):
        anchors = owners(counts[chunk]) + chunk.start
        partners = concat_ranges(lows[chunk], counts[chunk])
        is_pair = (
            np.maximum(
                lasts[partners] - firsts[anchors], lasts[anchors] - firsts[partners]
            )
            >= rule.seeds_per_passage - 1
        )
        if is_seeker:
            is_pair &= (max_freq[partners] >= min_freq[anchors]) & (
                (span_ids[partners] != span_ids[anchors]) | (span_ids[anchors] < 0)
            )
        anchors = anchors[is_pair]
        partners = partners[is_pair]
        keys = (mix64(anchor_hashes[anchors]) + anchor_hashes[partners]).view(np.int64)
        row = rows[run_starts[anchors]]
        first = np.maximum(firsts[anchors], firsts[partners] - rule.reach)
        last = np.minimum(lasts[anchors], lasts[partners] + rule.reach)
        span = {"first": first - (row << 32), "last": last - (row << 32)}
        yield pa.record_batch({"key": keys, "doc_id": doc_ids[row]} | span)


def _is_dense(positions: np.ndarray, rule: PassageMatchConfig) -> np.ndarray:
    """Return whether each seed lies in a range with enough shared seeds to form a matching passage."""
    min_density = 1 - rule.seed_words * rule.error_rate
    indices = np.arange(len(positions))
    # A gap penalty need not exceed the total score of all seeds. Capping it avoids precision loss in the sums.
    scores = indices - np.cumsum(
        np.minimum(
            min_density * np.diff(positions, prepend=0),
            len(positions) + rule.seed_words,
        )
    )
    suffix_max = np.maximum.accumulate(scores[::-1])
    stops = len(positions) - np.searchsorted(
        suffix_max, scores - (1 - min_density) * rule.seed_words - 0.01
    )
    return (
        np.maximum.accumulate(
            stops * (stops - indices >= rule.fewest_shared(rule.seed_words))
        )
        > indices
    )


def _find_covering_spans(
    positions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """Merge overlapping or adjacent passages and return the ID of the span covering each seed, or -1 if none does."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.append(-np.inf, np.maximum.accumulate(ends[order]))
    span_offsets = np.flatnonzero(starts > max_ends[:-1])
    span_ids = np.searchsorted(starts[span_offsets], positions, "right")
    span_ends = max_ends[np.append(span_offsets, len(starts))]
    return np.where(positions + rule.seed_words <= span_ends[span_ids], span_ids, -1)


class _TileIndex:
    """Regions of a batch of tiles, sources first, with an approximate index of each source's words and bigrams."""

    def __init__(self, regions: pa.RecordBatch, rule: PassageMatchConfig) -> None:
        regions = regions.sort_by(
            [
                (name, "ascending")
                for name in ("is_seeker", "tile", "doc_id", "offset", "first")
            ]
        )
        data, offsets = flatten_bytes(regions["words"])
        words = data.view(np.uint32)
        self._sites = regions
        self._rule = rule
        self._offsets = offsets // words.itemsize
        self._ids, self._firsts, self._lasts = (
            regions[name].to_numpy() for name in ("doc_id", "first", "last")
        )
        self._excerpts = Excerpts(words)
        self._seeds = window_hashes(words, rule.seed_words)
        self._word_slots = (words % _HASH_SLOTS).astype(np.int64)
        self._pair_slots = (mix64(window_hashes(words, 2)) % _HASH_SLOTS).view(np.int64)
        self._n_holders = regions["is_seeker"].false_count
        self._has = np.zeros((_HASH_SLOTS, self._n_holders), bool)
        sources = owners(np.diff(self._offsets[: self._n_holders + 1]))
        for slots in (self._word_slots, self._pair_slots):
            self._has[slots[: len(sources)], sources[: len(slots)]] = True
        self._known = [
            np.frombuffer(buffer, np.int64).reshape(-1, 4)
            for buffer in regions["known"].to_pylist()
        ]
        self._improved: set[int] = set()

    def passages(self) -> pa.RecordBatch:
        """Align each query with growing batches of sources, earliest first, so early matches prune later candidates."""
        pending, batch_size = list(self._candidates()), 2
        while pending:
            fragment_batches, n_fragments = [], 0
            for query, sources in pending:
                candidates = self._may_add(
                    query, self._may_supply(query, sources[:batch_size])
                )
                for fragments in self._matches(query, candidates):
                    fragment_batches.append(fragments)
                    if (
                        n_fragments := n_fragments + len(fragments.pair)
                    ) >= _LINKS_PER_BATCH:
                        self._align(fragment_batches)
                        fragment_batches, n_fragments = [], 0
            if n_fragments:
                self._align(fragment_batches)
            pending = [
                (query, sources[batch_size:])
                for query, sources in pending
                if len(sources) > batch_size
            ]
            batch_size *= 4

        updated_queries = np.array(sorted(self._improved), np.int64)
        known = [self._known[query] for query in updated_queries]
        queries = np.repeat(
            updated_queries, np.array([len(passages) for passages in known], np.int64)
        )
        starts, ends, source_ids, edits = np.vstack(
            [np.empty((0, 4), np.int64), *known]
        ).T
        offsets = self._sites["offset"].to_numpy()[queries]
        spans = {
            "start": starts + offsets,
            "end": ends + offsets,
            "edits": edits.astype(np.int32),
        }
        return pa.record_batch(
            {"doc_id": self._ids[queries], "source_id": source_ids} | spans
        )

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query with its tile's earlier sources that share enough bigrams within two passage lengths."""
        tiles = self._sites["tile"].to_numpy()
        min_bigrams = self._rule.fewest_shared(2)
        lows, highs = (
            np.searchsorted(tiles[: self._n_holders], tiles, side).tolist()
            for side in ("left", "right")
        )
        window_size = 2 * (self._rule.min_words - 1)
        for query in range(self._n_holders, len(tiles)):
            low = lows[query]
            high = low + self._ids[low : highs[query]].searchsorted(self._ids[query])
            has_bigram = self._has[
                self._pair_slots[self._offsets[query] : self._offsets[query + 1] - 1],
                low:high,
            ]
            sources = np.flatnonzero(
                has_bigram.sum(axis=0, dtype=np.int32) >= min_bigrams
            )
            if len(sources) and len(has_bigram) > window_size:
                counts = _prefix_sums(has_bigram[:, sources])
                sources = sources[
                    (counts[window_size:] - counts[:-window_size]).max(axis=0)
                    >= min_bigrams
                ]
            if len(sources):
                yield query, sources + low

    def _may_supply(self, query: int, sources: np.ndarray) -> np.ndarray:
        """Keep sources with enough occurrences of the query's words and bigrams, since each can match only once."""
        (start, stop), in_query = self._offsets[query : query + 2], np.zeros(
            _HASH_SLOTS, bool
        )
        for ngram_size, slots in ((2, self._pair_slots), (1, self._word_slots)):
            in_query[slots[start:stop]] = True
            sizes = self._offsets[sources + 1] - self._offsets[sources] - ngram_size + 1
            counts = sums(
                in_query[slots[concat_ranges(self._offsets[sources], sizes)]],
                lengths_to_offsets(sizes),
            )
            sources = sources[counts >= self._rule.fewest_shared(ngram_size)]
        return sources

    def _may_add(self, query: int, sources: np.ndarray) -> np.ndarray:
        """Keep sources that could yield a passage not contained in a known one, or a better match for a known one.

        Uses a lower bound on edit distance: a word missing from the source costs one edit, and a missing bigram whose
        words are both present costs at least half an edit. A passage must start and end on a shared bigram.
        """
        if not len(sources):
            return sources
        rule, (start, stop) = self._rule, self._offsets[query : query + 2]
        has_word = self._has[self._word_slots[start:stop, None], sources]
        has_bigram = self._has[self._pair_slots[start : stop - 1, None], sources]
        half_edits = _prefix_sums(
            (has_word[:-1] & has_word[1:] & ~has_bigram) + np.int8(2) * ~has_word[:-1]
        )
        slack = 2 * rule.error_rate * np.arange(stop - start)[:, None] - half_edits
        start_slack = np.where(has_bigram, slack[:-1], np.inf)
        end_slack = np.full((len(slack) + 2, len(sources)), -np.inf)
        np.add(
            slack[1:], 2 * rule.error_rate + 1e-6, out=end_slack[2:-1], where=has_bigram
        )

        known = self._known[query]
        min_ends = np.arange(len(slack)) + rule.min_words
        np.maximum.at(min_ends, np.maximum(known[:, 0], 0), known[:, 1] + 1)
        min_ends = np.minimum(np.maximum.accumulate(min_ends[:-1]), len(end_slack) - 1)
        may_extend = (
            np.maximum.accumulate(end_slack[::-1])[::-1][min_ends] >= start_slack
        )
        starts, ends, source_ids, edits = known[
            (known[:, 0] >= 0) & (known[:, 1] <= len(slack))
        ].T
        may_improve = (end_slack[ends] >= start_slack[starts]) & (
            self._ids[sources] < (source_ids + (edits > 0))[:, None]
        )
        return sources[may_extend.any(axis=0) | may_improve.any(axis=0)]

    def _matches(self, query: int, sources: np.ndarray) -> Iterator[FragmentBatch]:
        """Join each seed in the query region to its occurrences in sources that also contain one of its partners."""
        if not len(sources):
            return
        rule, (query_start, query_stop) = self._rule, self._offsets[query : query + 2]
        seeds, seed_starts, seed_ids, has_partner = self._partners(query)
        partners = np.flatnonzero(has_partner.any(axis=0))
        query_masks = np.packbits(has_partner[:, partners], axis=1)
        min_distance = rule.seeds_per_passage - 1
        sizes = (
            self._offsets[sources + 1] - self._offsets[sources] - rule.seed_words + 1
        )
        for chunk in bounded_slices(
            sizes, _CELLS_PER_BATCH // (query_stop - query_start)
        ):
            source = np.repeat(sources[chunk], sizes[chunk])
            positions = concat_ranges(self._offsets[sources[chunk]], sizes[chunk])
            source_seed_ids = np.searchsorted(seeds, self._seeds[positions])
            is_shared = (
                seeds.take(source_seed_ids, mode="clip") == self._seeds[positions]
            )
            source, positions, source_seed_ids = (
                source[is_shared],
                positions[is_shared],
                source_seed_ids[is_shared],
            )
            relative_pos = positions - self._offsets[source]
            candidates = np.flatnonzero(
                (relative_pos >= self._firsts[source])
                & (relative_pos <= self._lasts[source])
            )

            window_bounds = np.array(
                [[-rule.reach], [1 - min_distance], [min_distance], [rule.reach + 1]]
            )
            position_keys = source << 32 | positions
            counts = _prefix_sums(source_seed_ids[:, None] == partners)[
                np.searchsorted(
                    position_keys, position_keys[candidates] + window_bounds
                )
            ]
            source_masks = np.packbits(
                (counts[1] > counts[0]) | (counts[3] > counts[2]), axis=1
            )
            lows, highs = (
                np.searchsorted(seed_ids, source_seed_ids[candidates], side)
                for side in ("left", "right")
            )
            query_hits = concat_ranges(lows, highs - lows)
            source_hits = owners(highs - lows)
            is_match = (query_masks[query_hits] & source_masks[source_hits]).any(axis=1)
            query_hits = query_hits[is_match]
            source_hits = candidates[source_hits[is_match]]
            pairs = query * len(self._ids) + source[source_hits]
            yield merge_seed_matches(
                pairs,
                query_start + seed_starts[query_hits],
                positions[source_hits],
                rule.seed_words,
            )

    def _partners(
        self, query: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a region's distinct seeds, plus the start, ID and partner mask of each seed that has a partner.

        Results are sorted by seed ID. A partner is a more frequent seed a passage length away that is not covered by
        the same span of known passages.
        """
        rule = self._rule
        occurrences = np.frombuffer(self._sites["occurrences"][query].as_py(), np.int64)
        starts = np.flatnonzero(occurrences[: len(occurrences) - rule.seed_words + 1])
        occurrences = occurrences[starts]
        known = np.frombuffer(self._sites["known"][query].as_py(), np.int64)
        span_ids = _find_covering_spans(starts, known[::4], known[1::4], rule)
        seeds, seed_ids = np.unique(
            self._seeds[self._offsets[query] + starts], return_inverse=True
        )
        candidates = np.arange(
            *np.searchsorted(starts, [self._firsts[query], self._lasts[query] + 1])
        )
        candidates = candidates[np.argsort(seed_ids[candidates], kind="stable")]

        distances = starts.astype(np.int32) - starts[candidates, None].astype(np.int32)
        is_partner = (np.abs(distances) >= rule.seeds_per_passage - 1) & (
            np.abs(distances) <= rule.reach
        )
        ranks = np.argsort(np.argsort(occurrences, kind="stable"))
        is_partner &= (ranks > ranks[candidates, None]) & (
            (span_ids != span_ids[candidates, None]) | (span_ids < 0)
        )
        order = np.argsort(seed_ids)
        has_partner = np.logical_or.reduceat(
            is_partner[:, order], lengths_to_offsets(np.bincount(seed_ids))[:-1], axis=1
        )
        has_any_partner = has_partner.any(axis=1)
        return (
            seeds,
            starts[candidates[has_any_partner]],
            seed_ids[candidates[has_any_partner]],
            has_partner[has_any_partner],
        )

    def _align(self, fragment_batches: list[FragmentBatch]) -> None:
        chains = chain_pairs(
            FragmentBatch(*map(np.concatenate, zip(*fragment_batches, strict=True))),
            self._rule.gap_cost,
        )
        queries, sources = np.divmod(chains.pair, len(self._ids))
        bounds = self._offsets[np.stack([queries, queries + 1, sources, sources + 1])]
        pairs, starts, ends, edits = align_chains(
            self._excerpts, chains, bounds, self._rule, self._rule.reach
        )
        queries, sources = np.divmod(pairs, len(self._ids))
        alignments = np.stack(
            [
                starts - self._offsets[queries],
                ends - self._offsets[queries],
                self._ids[sources],
                edits,
            ],
            1,
        )
        for query in np.unique(queries).tolist():
            known = np.vstack(
                [
                    self._known[query],
                    alignments[slice(*np.searchsorted(queries, [query, query + 1]))],
                ]
            )
            self._known[query] = known[
                find_maximal_spans(np.zeros(len(known)), *known.T)
            ]
            self._improved.add(query)


def _prefix_sums(table: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of each column, with a leading row of zeros."""
    totals = np.zeros((len(table) + 1, table.shape[1]), np.int32)
    np.cumsum(table, axis=0, dtype=np.int32, out=totals[1:])
    return totals
