"""Explain fitted decision trees and random forests in terms of the original features."""

import json
import re
from collections.abc import Iterator, Sequence
from math import inf
from statistics import fmean
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.churn.cases import LABEL
from callmart.churn.models import RANDOM_FOREST, ChurnModel
from callmart.churn.preparation import (
    CategoryEncoder,
    FeaturePreprocessor,
    NumericScaler,
)
from callmart.operators.frames import small_frame

# Maps each feature index to the (lower, upper] interval of preprocessed values that leads to a leaf.
Bounds = dict[int, tuple[float, float]]

_SPLIT_PATTERN = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def compute_feature_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return each feature's impurity-based importance and rank."""
    names = model.preparation.predictors
    scores = (
        model.fitted.featureImportances.toArray().tolist()
        if model.fitted
        else [0.0] * len(names)
    )
    rows = [
        (name, score, 1 + sum(other > score for other in scores))
        for name, score in zip(names, scores, strict=True)
    ]
    ranked = sorted(rows, key=lambda row: row[2])
    return small_frame(
        spark, ranked, "attribute_name string, importance double, importance_rank int"
    )


def extract_tree_rules(model: ChurnModel, split_cases: DataFrame) -> DataFrame:
    """Extract one readable rule per decision tree leaf, highest risk first. Every case matches exactly one rule.

    Each rule includes the case count and churn rate for both the training and test sets,
    to show whether it generalises.
    """
    if model.fitted:
        leaves = _parse_leaf_bounds(model.fitted.toDebugString)
        leaf_assignments = model.fitted.transform(
            model.with_features(split_cases), {model.fitted.leafCol: "leaf"}
        )
    else:
        leaves, leaf_assignments = [{}], split_cases.withColumn("leaf", F.lit(0))
    has_nulls = split_cases.agg(
        *(F.bool_or(F.col(name).isNull()) for name in model.preparation.predictors)
    ).first()
    rules = [_format_rule(bounds, model.preparation, has_nulls) for bounds in leaves]

    is_train = F.col("split") == "train"
    coverage = leaf_assignments.groupBy(
        (F.col("leaf").cast("int") + 1).alias("rule_id")
    ).agg(
        F.count_if(is_train).alias("case_count"),
        F.count_if(is_train & (F.col(LABEL) == 1)).alias("churners"),
        F.avg(F.when(is_train, F.col(LABEL))).alias("churn_rate"),
        F.count_if(~is_train).alias("test_cases"),
        F.avg(F.when(~is_train, F.col(LABEL))).alias("test_churn_rate"),
    )
    rules_df = small_frame(
        split_cases.sparkSession, enumerate(rules, start=1), "rule_id int, rule string"
    )
    return rules_df.join(coverage, "rule_id").orderBy(F.desc("churn_rate"), "rule_id")


def risk_reasons(
    forest: ChurnModel, cases: DataFrame, key: str = "phone_number"
) -> DataFrame:
    """Return one row per case and predictor, with its ``contribution`` to the score and its ``reason_rank``.

    The change in churn rate at each split on a case's decision path is attributed to the split feature.
    The score equals ``base_probability`` (the mean root prediction) plus the sum of the contributions.
    """
    if forest.settings.algorithm != RANDOM_FOREST:
        raise ValueError("Reasons are given for the scores of a random forest.")
    names = forest.preparation.predictors
    base_probability = forest.preparation.churn_rate
    contributions = F.array_repeat(F.lit(0.0), len(names))
    scored = cases.withColumn("prediction", F.lit(base_probability))
    if forest.fitted:
        roots = [tree._java_obj.rootNode() for tree in forest.fitted.trees]
        base_probability = fmean(root.prediction() for root in roots)
        contributions_json = json.dumps(
            [list(_iter_leaf_contributions(root, [0.0] * len(names))) for root in roots]
        )
        tree_contributions = F.zip_with(
            F.from_json(F.lit(contributions_json), "array<array<array<double>>>"),
            F.col("leaves").cast("array<int>"),
            lambda tree, leaf: F.get(tree, leaf),
        )
        contributions = F.aggregate(
            tree_contributions,
            contributions.cast("array<double>"),
            lambda acc, deltas: F.zip_with(
                acc, deltas, lambda total, delta: total + delta / len(roots)
            ),
        )
        scored = forest.fitted.transform(
            forest.with_features(cases), {forest.fitted.leafCol: "leaves"}
        )
        scored = scored.withColumn("leaves", vector_to_array(F.col("leaves")))

    def build_reason(name: Column, contribution: Column) -> Column:
        rank = F.size(F.filter("contributions", lambda other: other > contribution)) + 1
        return F.struct(
            name.alias("attribute_name"),
            contribution.alias("contribution"),
            rank.alias("reason_rank"),
        )

    explained = scored.select(
        key,
        F.col("prediction").alias("churn_probability"),
        contributions.alias("contributions"),
    )
    return (
        explained.select(
            "*", F.inline(F.zip_with(F.lit(list(names)), "contributions", build_reason))
        )
        .withColumn("base_probability", F.lit(base_probability))
        .select(
            key,
            "attribute_name",
            "churn_probability",
            "base_probability",
            "contribution",
            "reason_rank",
        )
    )


def _iter_leaf_contributions(
    node: Any, contributions: list[float]
) -> Iterator[list[float]]:
    """Yield the cumulative feature contributions for each leaf under an MLlib node, from left to right."""
    if not node.numDescendants():
        yield contributions
        return
    feature_index = node.split().featureIndex()
    parent_prediction = node.prediction()
    for child in (node.leftChild(), node.rightChild()):
        child_contributions = list(contributions)
        child_contributions[feature_index] += child.prediction() - parent_prediction
        yield from _iter_leaf_contributions(child, child_contributions)


def _parse_leaf_bounds(debug_string: str) -> Iterator[Bounds]:
    """Parse each leaf's bounds from a tree's debug string, which lists leaves in MLlib's leaf index order."""
    stack: list[tuple[int, Bounds]] = [(-1, {})]
    for line in debug_string.splitlines()[1:]:
        indent = len(line) - len(line.lstrip())
        while stack[-1][0] >= indent:
            stack.pop()
        bounds = stack[-1][1]
        if split_match := _SPLIT_PATTERN.search(line):
            feature_index = int(split_match[1])
            threshold = float(split_match[3])
            lower, upper = bounds.get(feature_index, (-inf, inf))
            interval = (
                (lower, min(upper, threshold))
                if split_match[2] == "<="
                else (max(lower, threshold), upper)
            )
            stack.append((indent, bounds | {feature_index: interval}))
        else:
            yield bounds


def _format_rule(
    bounds: Bounds, preprocessor: FeaturePreprocessor, has_nulls: Sequence[bool]
) -> str:
    """Format leaf bounds as a SQL predicate. Null checks are added only for features that contain nulls.

    Categorical features with a code table use the code column added by ``FeaturePreprocessor.with_codes``.
    """
    conditions = []
    for feature_index, (lower, upper) in bounds.items():
        name = preprocessor.predictors[feature_index]
        if name in preprocessor.scales:
            sql, matches_null = _format_range_predicate(
                name, preprocessor.scales[name], lower, upper
            )
        elif name in preprocessor.code_tables:
            sql = _format_range_predicate(
                f"{name}_code", NumericScaler(), lower, upper
            )[0]
            matches_null = False
        else:
            sql, matches_null = _format_in_predicate(
                name, preprocessor.codes[name], lower, upper
            )
        conditions.append(
            f"({sql} OR {name} IS NULL)"
            if matches_null and has_nulls[feature_index]
            else sql
        )
    return " AND ".join(conditions) or "TRUE"


def _format_range_predicate(
    name: str, scaler: NumericScaler, lower: float, upper: float
) -> tuple[str, bool]:
    limits = [(">", lower), ("<=", upper)]
    sql = " AND ".join(
        f"{name} {op} {scaler.unscaled(limit):.10g}"
        for op, limit in limits
        if abs(limit) < inf
    )
    return sql, lower < scaler.scaled(scaler.mean) <= upper


def _format_in_predicate(
    name: str, encoder: CategoryEncoder, lower: float, upper: float
) -> tuple[str, bool]:
    included = [
        value for code, value in enumerate(encoder.values) if lower < code <= upper
    ]
    # The branch that matches nulls also matches unseen values, so express it as an exclusion list.
    matches_null = None in included
    literals = (
        [value for value in encoder.values if value not in included]
        if matches_null
        else included
    )
    quoted = ", ".join(
        "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'" for value in sorted(literals)
    )
    if len(literals) == 1:
        return f"{name} {'<>' if matches_null else '='} {quoted}", matches_null
    return f"{name} {'NOT IN' if matches_null else 'IN'} ({quoted})", matches_null
