"""Document quality filtering with two fixed rules and a decision list trained on labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.llm.decision_lists import DecisionList, learn_decision_list
from callmart.llm.tables import get_consistent_labels
from callmart.llm.text_statistics import STATISTICS, text_statistics
from callmart.operators.frames import materialize
from callmart.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def build_quality_features(statistics: Column) -> dict[str, Column]:
    """Build the decision list features from a struct of text statistics. Ratios with a zero denominator are 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "n_words": statistics["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "letter_share": ratio("n_letters", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
    }


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
) -> DecisionList:
    """Train a quality decision list from ``labels`` (``doc_id`` and a ``label`` column: 1 for good, 0 for bad).

    At most ``max_examples`` labelled documents are sampled by a hash of their id, and only their ten features and
    label are collected to the driver. Documents that fail the fixed rules are excluded, as are null or conflicting
    labels. With no training examples, the list keeps every document. The result is independent of row order and
    partitioning.
    """
    valid_labels = get_consistent_labels(labels, label).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = materialize(
        valid_labels.orderBy(*hash_order).limit(max_examples), "quality-labels"
    )
    training_stats = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics("text").alias("statistics"))
        .filter(~_fails_fixed_rules(F.col("statistics")))
        .orderBy(*hash_order, "statistics")
        .limit(max_examples)
    )
    features = build_quality_features(F.col("statistics"))
    examples = training_stats.select(
        "label", *(value.alias(name) for name, value in features.items())
    ).toArrow()
    is_good = np.asarray(examples["label"].to_numpy(), bool)
    return learn_decision_list(
        {name: examples[name].to_numpy() for name in features}, is_good
    )


def with_quality(
    docs: DataFrame, rules: DecisionList, text: str = "text", name: str = "quality"
) -> DataFrame:
    """Add a struct column ``name`` with the text statistics, ``base_failed``, ``kept`` and ``rule``.

    ``base_failed`` is true if a text has fewer than 50 words (including null and empty texts) or more than half of
    its words are in repeated three-word windows. For other texts, ``kept`` is the decision list's prediction and
    ``rule`` is the matching rule, if any.

    Requires no shuffle. Preserves all rows, including duplicates, and all other columns. An existing ``name`` column
    is overwritten.
    """
    statistics = F.col(name)
    base_failed = _fails_fixed_rules(statistics)
    decision = rules.decide(build_quality_features(statistics))
    quality = F.struct(
        *(statistics[field].alias(field) for field in STATISTICS),
        base_failed.alias("base_failed"),
        (~base_failed & decision["verdict"]).alias("kept"),
        F.when(~base_failed, decision["rule"]).alias("rule"),
    )
    return docs.withColumn(name, text_statistics(text)).withColumn(name, quality)


def _fails_fixed_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
