"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian pruning of candidates.

1. Compute a MinHash signature for every document and deduplicate identical texts.
2. Treat texts that share an LSH band as candidates. Pruning shuffles their signatures, not their text.
3. Fetch the texts that have a remaining candidate and verify the remaining pairs exactly.

Candidate pairs are never materialized as rows. Each bucket is split into blocks of bounded weight, and a task processes
a *tile* of one or two blocks, generating pairs in bounded batches. In step 3, each text has one *home* block, of texts
with the same minimum candidate id. Similar texts usually share it, so most are shuffled once. No pair is verified twice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from callmart.llm.batches import make_chunked_udf, map_groups, text_or_empty
from callmart.llm.components import find_connected_components
from callmart.llm.minhash import BAND_BYTES, HASHES_PER_BAND, Shingles, SimilarityConfig
from callmart.llm.ragged import bounded_slices, concat_ranges, run_offsets, run_starts
from callmart.llm.tables import deduplicate_by_id
from callmart.llm.texts import flatten_bytes, pack_sequences
from callmart.operators.frames import materialize
from callmart.operators.joins import sparse_lookup

# Target number of shingles per block. Each text counts as at least 1,000, which also bounds the pairs per tile.
SHINGLES_PER_BLOCK = 400_000
_MIN_WEIGHT = 1_000
_PAIR_BATCH_SIZE = 1 << 16
_BUCKET_HASH_BITS = 56

Pairs = tuple[np.ndarray, np.ndarray]


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links`` (its number of similar documents).

    A cluster is a connected component of similar documents, and ``class_id`` is its smallest id. Exact duplicates are
    similar, as are all null, empty and blank texts. Rows are deduplicated by id, keeping the greatest text. Rows with
    a null id have no cluster and no links. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    sketches, texts = _compute_signatures(docs, config)

    def summarize_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["doc_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right, _ = _verify_pairs(tile, config)
        src = np.append(left, right)
        dst = np.append(right, left)
        link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
        return pa.table(
            {
                "node": nodes,
                "root": _find_component_roots(nodes, src, dst),
                "links": link_counts,
            }
        )

    tiles = _build_candidate_tiles(docs, texts, config, block_shingles)
    summaries = tiles.applyInArrow(summarize_tile, "node long, root long, links long")
    linked_nodes = materialize(summaries.filter(F.col("links") > 0), "linked")
    roots = find_connected_components(linked_nodes.select("node", "root"))
    clusters = (
        texts.join(
            linked_nodes.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .join(roots, "node", "left")
        .select("digest", F.coalesce("root", "node").alias("class_id"), "n_links")
    )
    clustered_docs = sparse_lookup(
        sketches.select("doc_id", "digest"),
        materialize(clusters, "classes"),
        ["digest"],
    )
    return clustered_docs.select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for each pair of similar texts, with ``doc_id < other_id``.

    Exact duplicates are represented by their smallest id. Edge cases are handled as in :func:`cluster_near_duplicates`,
    which is the better choice when large groups of near-duplicates would produce many pairs.
    """

    def list_pairs(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _verify_pairs(tile, config)
        min_ids, max_ids = np.sort(
            tile["doc_id"].to_numpy()[np.stack([left, right])], axis=0
        )
        return pa.table({"doc_id": min_ids, "other_id": max_ids, "jaccard": jaccard})

    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    tiles = _build_candidate_tiles(
        docs, _compute_signatures(docs, config)[1], config, block_shingles
    )
    return tiles.applyInArrow(list_pairs, "doc_id long, other_id long, jaccard double")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id per cluster (see :func:`cluster_near_duplicates`) and rows with a null id."""
    duplicates = (
        cluster_near_duplicates(docs, config)
        .filter(F.col("class_id") != F.col("doc_id"))
        .select("doc_id")
    )
    return sparse_lookup(
        deduplicate_by_id(docs),
        materialize(duplicates, "duplicates"),
        ["doc_id"],
        "left_anti",
    )


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's digest and sketch, and each distinct text's minimum id, count, size and signature."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, config)
        signatures = pack_sequences(
            shingles.signatures(), np.arange(len(texts) + 1) * config.n_hashes
        )
        return pa.StructArray.from_arrays(
            [shingles.counts, signatures], ["size", "signature"]
        )

    text = text_or_empty("text")
    hashed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2(text, 256))).alias("digest"),
        make_chunked_udf(compute_sketches, "struct<size: long, signature: binary>")(
            text
        ).alias("sketch"),
    )
    sketches = materialize(hashed_docs, "sketches")
    distinct_texts = (
        sketches.dropna(subset="digest")
        .groupBy("digest", "sketch.size", "sketch.signature")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    return sketches, materialize(distinct_texts, "texts")


def _build_candidate_tiles(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig, block_shingles: int
) -> GroupedData:
    """Group texts into tiles, pairing each text with every home block where it has a candidate left after pruning."""

    def find_target_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        signatures = (
            flatten_bytes(batch["signature"])[0].view(np.uint16).reshape(len(batch), -1)
        )
        blocks, block_idx = np.unique(batch["home"].to_numpy(), return_inverse=True)
        bands = signatures.view(np.uint64).T.copy()
        keys = [np.empty(0, np.int64)]
        for pairs in _pairs(batch["tile"].to_numpy(), batch["side"].to_numpy()):
            left, right = config.prune(
                signatures, *_drop_seen_pairs(bands, batch["band"].to_numpy(), *pairs)
            )
            keys.append(
                _sorted_unique(
                    np.append(
                        left * len(blocks) + block_idx[right],
                        right * len(blocks) + block_idx[left],
                    )
                )
            )
        row_idx, target_idx = np.divmod(
            _sorted_unique(np.concatenate(keys)), len(blocks)
        )
        offsets = run_offsets(row_idx).astype(np.int32)
        candidate_docs = batch.select(["doc_id", "copies", "home"]).take(
            row_idx[offsets[:-1]]
        )
        yield candidate_docs.append_column(
            "visited", pa.ListArray.from_arrays(offsets, blocks[target_idx])
        )

    memberships = _candidates(texts, config, block_shingles).select(
        "*", F.inline("buckets")
    )
    tiled = memberships.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        *_assign_tile(
            F.xxhash64("bucket", _assign_block(F.col("blocks"))),
            F.xxhash64("bucket", "other"),
        ),
        F.shiftright("bucket", _BUCKET_HASH_BITS).alias("band"),
        F.col("node").alias("doc_id"),
        "copies",
        "home",
        "signature",
    )
    targets = map_groups(
        tiled,
        "tile",
        find_target_blocks,
        "doc_id long, copies long, home long, visited array<long>",
    )
    all_targets = F.array_distinct(F.flatten(F.collect_set("visited")))
    routes = targets.groupBy("doc_id", "copies", "home").agg(
        all_targets.alias("visited")
    )
    routed_docs = sparse_lookup(
        docs, materialize(routes, "routes"), ["doc_id"], "inner"
    )
    replicated_docs = routed_docs.withColumn("visited", F.explode("visited")).select(
        *_assign_tile(F.col("home"), F.col("visited")),
        F.col("doc_id").cast("long"),
        "copies",
        text_or_empty("text").alias("text"),
    )
    return replicated_docs.groupBy("tile")


def _candidates(
    texts: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return the texts that share an LSH band with another text, with their shared ``buckets`` and ``home`` block."""
    band = F.col("band")
    band_hash = F.xxhash64(
        F.substring("signature", (band * BAND_BYTES + 1).cast("int"), BAND_BYTES)
    )
    bucket = F.shiftleft(band, _BUCKET_HASH_BITS) + F.shiftrightunsigned(
        band_hash, 64 - _BUCKET_HASH_BITS
    )
    bands = F.sequence(
        F.lit(0), F.lit(config.n_hashes // HASHES_PER_BAND - 1).cast("long")
    )
    members = texts.withColumn("band", F.explode(bands)).select(
        bucket.alias("bucket"), "node", "size"
    )

    n_blocks = F.ceil(F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))) / block_shingles)
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        n_blocks.alias("blocks"),
        F.min("node").alias("first_member"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    # Near-duplicates collide in many bands, so deduplicate buckets with identical members and keep the earliest band.
    bucket_groups = bucket_stats.filter(F.col("texts") > 1).groupBy(
        "texts", "blocks", "first_member", "members"
    )
    buckets = materialize(
        bucket_groups.agg(F.min("bucket").alias("bucket")).drop("texts", "members"),
        "buckets",
    )

    by_node = sparse_lookup(members.drop("size"), buckets, ["bucket"], "inner").groupBy(
        "node"
    )
    text_buckets = by_node.agg(
        F.collect_list(F.struct("bucket", "blocks")).alias("buckets"),
        F.min("first_member").alias("leader"),
    )
    candidates = materialize(
        text_buckets.join(texts.drop("digest"), "node"), "candidates"
    )
    oversized_groups = (
        candidates.groupBy("leader")
        .agg(n_blocks.alias("homes"))
        .filter(F.col("homes") > 1)
    )
    with_block_counts = sparse_lookup(
        candidates, materialize(oversized_groups, "crowds"), ["leader"]
    )
    return with_block_counts.withColumn(
        "home", F.xxhash64("leader", _assign_block(F.coalesce("homes", F.lit(1))))
    )


def _assign_block(n_blocks: Column) -> Column:
    """Assign a text to a block by hash range, so each block of a bucket overlaps only a few home blocks."""
    return F.shiftright(F.shiftrightunsigned(F.xxhash64("node"), 32) * n_blocks, 32)


def _assign_tile(block: Column, other_block: Column) -> tuple[Column, Column]:
    """Return the ``tile`` key of two blocks and the ``side`` of ``block``: -1 or 1, or 0 if the blocks are equal."""
    side = F.when(block < other_block, -1).when(block > other_block, 1).otherwise(0)
    return F.xxhash64(
        F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile"), side.alias("side")


def _pairs(tiles: np.ndarray, sides: np.ndarray) -> Iterator[Pairs]:
    """Yield batches of row index pairs for each tile: all pairs within side 0 and between sides -1 and 1."""
    keys = 3 * np.unique(tiles, return_inverse=True)[1] + sides
    order = np.argsort(keys)
    keys, sides = keys[order], sides[order]
    starts = np.where(
        sides == 0, np.arange(len(order)) + 1, np.searchsorted(keys, keys - 2 * sides)
    )
    counts = np.where(
        sides == 1, 0, np.searchsorted(keys, keys - 2 * sides, "right") - starts
    )
    for batch in bounded_slices(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(order[batch], counts[batch]), order[
            concat_ranges(starts[batch], counts[batch])
        ]


def _drop_seen_pairs(
    bands: np.ndarray, current_bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Pairs:
    """Drop pairs that already collided in an earlier band."""
    for band in range(current_bands[left].max(initial=0)):
        is_new = (bands[band][left] != bands[band][right]) | (
            current_bands[left] <= band
        )
        left, right = left[is_new], right[is_new]
    return left, right


def _verify_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles = Shingles(tile["text"].combine_chunks(), config)
    signatures = shingles.signatures()
    sides = tile["side"].to_numpy()
    candidate_pairs = [
        config.prune(signatures, *pairs) for pairs in _pairs(np.zeros(len(tile)), sides)
    ]
    left, right = np.concatenate(candidate_pairs, axis=1)
    jaccard = shingles.jaccard(left, right)
    is_similar = jaccard >= config.threshold
    return left[is_similar], right[is_similar], jaccard[is_similar]


def _find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = nodes.copy()
    while (roots[dst] < roots[src]).any():
        np.minimum.at(roots, src, roots[dst])
    return roots


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
