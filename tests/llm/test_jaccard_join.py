"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from callmart.llm import queries, sql
from callmart.llm.components import find_connected_components
from callmart.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from callmart.llm.minhash import HASHES_PER_STEP, Shingles, SimilarityConfig
from callmart.operators.frames import small_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return large near- and exact-duplicate clusters, a transitive chain, a pair at the threshold and edge cases."""
    near_duplicates = [
        edited(generate_words(120, 1), 1 + seed % 4, seed) for seed in range(90)
    ]
    sliding_windows = [
        generate_words(200, 2)[start : start + 100] for start in range(0, 100, 7)
    ]
    threshold_doc = generate_words(54, 3)
    long_doc = generate_words(30_000, 4)
    word_lists = [
        *near_duplicates,
        *[generate_words(40, 5)] * 60,
        *sliding_windows,
        threshold_doc,
        threshold_doc[:44],
        threshold_doc[11:],
        long_doc,
        edited(long_doc, 20, 0),
    ]
    corpus = [
        *map(" ".join, word_lists),
        *(" ".join(generate_words(60, 10 + n)) for n in range(20)),
        *EDGE_CASE_TEXTS,
        "two\nWORDS",
    ]
    random.Random(0).shuffle(corpus)
    return corpus


def brute_force_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    word_lists = [(text or "").lower().encode().split() for text in texts]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    intersection_sizes = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
    }
    similarities = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in intersection_sizes.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_clusters_and_degrees_are_exact_when_groups_span_many_blocks(
    spark, texts, as_if_large
):
    edges = brute_force_similar_pairs(texts)
    cluster_ids = label_connected_components(len(texts), edges)
    degrees = np.bincount(np.ravel(list(edges)), minlength=len(texts))
    result_df = cluster_near_duplicates(
        documents(spark, [*texts, texts[0]], [*range(len(texts)), None]),
        block_shingles=15_000,
    )
    assert_same_rows(
        result_df,
        [*zip(range(len(texts)), cluster_ids, degrees, strict=True), (None, None, 0)],
    )


def test_similar_pairs_of_distinct_texts_appear_once_with_exact_jaccard(spark, texts):
    non_null_texts = [text or "" for text in texts]
    canonical_ids = {non_null_texts.index(text) for text in non_null_texts}
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(texts).items()
        if canonical_ids.issuperset(pair)
    ]
    assert any(similarity == 0.8 for _, _, similarity in expected)
    assert_same_rows(find_similar_pairs(documents(spark, texts)), expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_words(80, 1))
    other_text = " ".join(generate_words(80, 2))
    rows = [
        (5, text + " more"),
        (3, text),
        (3, text),
        (8, other_text),
        (8, None),
        (None, text),
        (1, None),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(
        small_frame(spark, rows, "doc_id long, text string").coalesce(2)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, text), (8, other_text), (None, text), (1, None)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "copies"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_prunes_pairs_iff_posterior_is_below_tolerance():
    config = SimilarityConfig(tolerance=1e-3)
    jaccard = np.linspace(0, 1, 200_001)
    for step, min_matches in enumerate(config.fewest_matches, 1):
        densities = [
            jaccard**m * (1 - jaccard) ** (step * HASHES_PER_STEP - m)
            for m in (min_matches - 1, min_matches)
        ]
        pruned_posterior, retained_posterior = (
            density[jaccard >= 0.8].sum() / density.sum() for density in densities
        )
        assert pruned_posterior < config.tolerance <= retained_posterior


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    pairs = [
        (generate_words(104, seed), generate_words(104, seed)[: 84 if seed % 2 else 44])
        for seed in range(400)
    ]
    signatures = Shingles(
        pa.array([" ".join(words) for pair in pairs for words in pair]),
        SimilarityConfig(),
    ).signatures()
    left_indices, _ = SimilarityConfig().prune(
        signatures, np.arange(0, 800, 2), np.arange(1, 800, 2)
    )
    assert left_indices.tolist() == list(range(2, 800, 4))
    estimates = (signatures[2::4] == signatures[3::4]).mean(axis=1)
    assert (estimates.mean(), estimates.std()) == pytest.approx(
        (0.8, (0.8 * 0.2 / 128) ** 0.5), abs=0.008
    )


def test_finds_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(80), 80)
    edges = [
        *zip(nodes[:20], nodes[1:21], strict=True),
        *((nodes[30], node) for node in nodes[30:75]),
    ]
    roots = dict(
        collect_rows(
            find_connected_components(small_frame(spark, edges, "a long, b long"))
        )
    )
    assert [roots.get(node, node) for node in range(80)] == label_connected_components(
        80, edges
    )


def test_near_duplicate_query_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'"
        )
        expected = connection.sql(sql.SIMILARITY_CLASSES).fetchall()
    assert_same_rows(queries.near_duplicate_classes(spark, sample_folder), expected)
