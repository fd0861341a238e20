"""Tests for text metrics against reference counts, and learned rules against known rules and held-out labels."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from callmart.llm import queries
from callmart.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from callmart.llm.quality_rules import learn_quality_rules, with_quality
from callmart.llm.tables import get_consistent_labels, read_table
from callmart.operators.frames import small_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def compute_reference_metrics(text: str) -> dict[str, int | bool]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdigit, text)),
    }


def predict_with_rules(
    decision_list: DecisionList, features: dict[str, np.ndarray]
) -> np.ndarray:
    rule_masks = [
        np.all([condition.holds(features) for condition in rule.conditions], axis=0)
        for rule in decision_list.rules
    ]
    return np.select(
        rule_masks,
        [rule.verdict for rule in decision_list.rules],
        decision_list.default,
    )


def test_metrics_match_reference_for_edge_cases(spark):
    half_repeated = " ".join(generate_words(15, 1) * 2 + generate_words(30, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b c",
        "a b",
        half_repeated,
        "#1 <A>\n" * 9,
        " ".join(generate_words(90_000, 3)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, [7] * len(texts)))
    quality_df = with_quality(docs_df, DecisionList())
    assert quality_df.columns == docs_df.columns
    for text, row in zip(texts, quality_df.collect(), strict=True):
        expected = compute_reference_metrics(text or "")
        assert row.quality.asDict() == expected | {
            "kept": not expected["base_failed"],
            "rule": None,
        }


def test_learns_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(1)

    def generate_dataset(size: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
        features = {name: rng.random(size) for name in "abcd"}
        return features, ~(
            (features["a"] > 0.85) | ((features["b"] <= 0.3) & (features["c"] > 0.6))
        )

    (train_features, train_labels), (test_features, test_labels) = generate_dataset(
        4_000
    ), generate_dataset(4_000)
    decision_list = learn_decision_list(
        train_features, train_labels ^ (rng.random(len(train_labels)) < 0.04)
    )
    assert (
        predict_with_rules(decision_list, test_features) == test_labels
    ).mean() > 0.99
    assert sorted(
        sorted({c.feature for c in rule.conditions}) for rule in decision_list.rules[:2]
    ) == [["a"], ["b", "c"]]
    assert (
        learn_decision_list(train_features, rng.random(len(train_labels)) < 0.8)
        == DecisionList()
    )


def test_first_matching_rule_takes_precedence_in_spark_and_sql(spark):
    decision_list = DecisionList(
        (
            Rule((Condition("a", True, 5.0), Condition("b", False, 1.0)), True),
            Rule((Condition("a", True, 2.0),), False),
        )
    )
    features_df = small_frame(
        spark, [(6.0, 1.0), (6.0, 1.5), (2.0, 0.0)], "a double, b double"
    )
    predictions_df = features_df.select(
        decision_list.decide({name: F.col(name) for name in "ab"}),
        F.expr(decision_list.sql()),
    ).toDF("d", "sql")
    assert collect_rows(predictions_df.select("d.*", "sql")) == [
        (True, "a > 5.0 AND b <= 1.0", True),
        (False, "a > 2.0", False),
        (True, None, True),
    ]


def test_rules_from_bounded_sample_generalize_to_held_out_documents(
    spark, sample_folder
):
    docs_df = read_table(spark, sample_folder, "documents")
    labels_df = read_table(spark, sample_folder, "labels")
    decision_list = learn_quality_rules(
        with_conflicting_columns(docs_df),
        labels_df.filter("doc_id < 500"),
        max_examples=150,
    )
    assert decision_list == learn_quality_rules(
        docs_df.repartition(3), labels_df.filter("doc_id < 500"), max_examples=150
    )
    assert 0 < sum(rule.covered for rule in decision_list.rules) < 150
    held_out_df = with_quality(docs_df, decision_list, name="judged").join(
        labels_df.filter("doc_id >= 500"), "doc_id"
    )
    is_correct = (F.col("judged.kept") == (F.col("quality") == 1)).cast("int")
    assert (
        held_out_df.filter("NOT judged.base_failed").agg(F.avg(is_correct)).first()[0]
        > 0.97
    )


def test_ignores_null_and_conflicting_labels_and_handles_empty_input(spark):
    labels_df = small_frame(
        spark,
        [(0, 1), (0, 0), (1, None), (None, 1), (2, 0), (2, 0)],
        "doc_id long, quality int",
    )
    assert collect_rows(get_consistent_labels(labels_df, "quality")) == [(2, False)]
    assert learn_quality_rules(documents(spark, []), labels_df) == DecisionList()
    assert with_quality(documents(spark, []), DecisionList()).collect() == []


def test_quality_query_matches_reference_metrics_and_labels(spark, sample_folder):
    result_df = queries.quality_verdicts(spark, sample_folder)
    rows = result_df.collect()
    texts = read_column_by_key(sample_folder, "documents", "doc_id", "text")
    expected = [
        (doc_id, *map(compute_reference_metrics(text).get, result_df.columns[1:7]))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    labels = read_column_by_key(sample_folder, "labels", "doc_id", "quality")
    assert all(
        row.kept == (labels[row.doc_id] and not row.base_failed)
        for row in rows
        if row.doc_id in labels
    )
