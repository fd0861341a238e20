"""Ordered lists of threshold rules, learned by sequential covering (Cohen, "Fast effective rule induction", 1995)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_PRUNING_FRACTION = 1 / 3

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A prediction for rows matching all conditions, with training counts on examples no earlier rule covers."""

    conditions: tuple[Condition, ...]
    verdict: bool
    covered: int = 0
    correct: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that applies the first matching rule and falls back to ``default``."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def decide(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE WHEN expression returning a struct of ``verdict`` and the matching ``rule`` (null if none)."""

        def build_result(verdict: bool, rule: str | None) -> Column:
            return F.struct(
                F.lit(verdict).alias("verdict"),
                F.lit(rule).cast("string").alias("rule"),
            )

        case_expr = F.when(F.lit(False), None)
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_conditions(rule.conditions, features, F.lit(True)),
                build_result(rule.verdict, str(rule)),
            )
        return case_expr.otherwise(build_result(self.default, None))

    def sql(self) -> str:
        """Render the verdict as a SQL expression for review or storage, using feature names as column names."""
        branches = "".join(
            f"  WHEN {rule} THEN {rule.verdict}\n" for rule in self.rules
        )
        return (
            f"CASE\n{branches}  ELSE {self.default}\nEND"
            if branches
            else str(self.default)
        )


def learn_decision_list(
    examples: Examples, labels: np.ndarray, max_rejections: int = 3, seed: int = 0
) -> DecisionList:
    """Learn rules for the minority class and default to the majority class (True on a tie or empty input).

    Each rule is grown on two thirds of the uncovered examples and pruned on the rest. It is accepted if it saves more
    bits on the labels than its conditions cost (minimum description length). Training stops after ``max_rejections``
    consecutive rejections.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    uncovered = np.ones(len(labels), bool)
    rng = np.random.default_rng(seed)
    rules = []
    rejections = 0
    while rejections < max_rejections and (is_target & uncovered).any():
        pruning_mask = rng.random(len(labels)) < _PRUNING_FRACTION
        unpruned = _grow_rule(examples, is_target, uncovered & ~pruning_mask)
        conditions = _prune_rule(
            unpruned, examples, is_target, uncovered & pruning_mask
        )
        covered = _matches_conditions(conditions, examples, uncovered)
        total = int(covered.sum())
        correct = int(is_target[covered].sum())
        bits_saved = (
            _bits(is_target[uncovered])
            - _bits(is_target[covered])
            - _bits(is_target[uncovered & ~covered])
        )
        if (
            conditions
            and 2 * correct > total
            and bits_saved
            > len(conditions) * math.log2(len(examples) * uncovered.sum())
        ):
            rules.append(Rule(conditions, not default, total, correct))
            uncovered, rejections = uncovered & ~covered, 0
        else:
            rejections += 1
    return DecisionList(tuple(rules), default)


def _grow_rule(
    examples: Examples, is_target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by FOIL gain until only target examples are covered or no split has positive gain."""
    conditions = []
    while is_target[covered].any() and not is_target[covered].all():
        splits = [
            _find_best_split(name, values[covered], is_target[covered])
            for name, values in examples.items()
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the gain, margin (gap width relative to the value range) and condition of a feature's best split."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cumulative_targets = np.cumsum(is_target[order])
    split_points = np.flatnonzero(np.diff(values) > 0)
    if not len(split_points):
        return 0.0, 0.0, None
    target_counts = np.stack(
        [
            cumulative_targets[split_points],
            cumulative_targets[-1] - cumulative_targets[split_points],
        ]
    )
    sizes = np.stack([split_points + 1, len(values) - split_points - 1])
    gains = target_counts * np.log2(
        np.maximum(target_counts, 1) * len(values) / (sizes * cumulative_targets[-1])
    )
    above, best = np.unravel_index(np.argmax(gains), gains.shape)
    low = float(values[split_points[best]])
    high = float(values[split_points[best] + 1])
    margin = (high - low) / (values[-1] - values[0])
    return (
        float(gains[above, best]),
        margin,
        Condition(feature, bool(above), _round_between(low, high)),
    )


def _round_between(low: float, high: float) -> float:
    """Return the shortest decimal in the middle half of the interval, falling back to ``low``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_target: np.ndarray,
    pruning_mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix that maximizes true positives minus false positives on held-out examples."""

    def score_prefix(length: int) -> int:
        covered = _matches_conditions(conditions[:length], examples, pruning_mask)
        return int(2 * is_target[covered].sum() - covered.sum())

    return tuple(
        conditions[: max(range(1, len(conditions) + 1), key=score_prefix, default=0)]
    )


def _matches_conditions(
    conditions: Sequence[Condition], features: Mapping, mask: np.ndarray | Column
) -> np.ndarray | Column:
    for condition in conditions:
        mask = mask & condition.holds(features)
    return mask


def _bits(labels: np.ndarray) -> float:
    """Return the optimal code length in bits for binary labels: their count times their entropy."""
    counts = (int(labels.sum()), int((~labels).sum()))
    return sum(count * math.log2(len(labels) / count) for count in counts if count)
