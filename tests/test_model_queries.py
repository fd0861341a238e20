"""Each model query trains the algorithms that it names on the cases that it names, and the models are of use."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from itertools import accumulate, product
from statistics import fmean
from unittest.mock import patch

import pytest

from callmart.churn.models import (
    ALGORITHMS,
    DECISION_TREE,
    NAIVE_BAYES,
    RANDOM_FOREST,
    ChurnModel,
)
from callmart.churn.sql import CASE_TABLE, POINT_IN_TIME_CASES, SPLIT_BY_CASE
from callmart.plans import queries
from tests.support import fetch_sql_rows, started_for_selected_queries
from tests.test_models import pairwise_auc

FULL_TRAIN_SQL = f"({SPLIT_BY_CASE}) WHERE bucket > 20"
UNDERSAMPLED_TRAIN_SQL = f"{FULL_TRAIN_SQL} AND (churned = 1 OR bucket > 80)"
TRAIN_SQL_BY_FOLD = [f"{FULL_TRAIN_SQL} AND bucket % 3 <> {fold}" for fold in range(3)]
TRAIN_SQL_BY_CUTOFF_MONTH = {
    month: f"({POINT_IN_TIME_CASES}) WHERE month(month_start) < {month}"
    for month in (2, 3, 4)
}
PREDICTION_COLUMNS = (
    "phone_number month_num case_id churned prediction probability churn_probability"
)


def separates(rows: list, by: str | None = None) -> bool:
    groups = defaultdict(list)
    for row in rows:
        groups[by and row[by]].append(row)
    return min(map(pairwise_auc, groups.values())) > 0.65


def tenure_leaks(rows: list) -> bool:
    areas = {(row.correction, row.model): row.auc for row in rows}
    return min(areas.values()) >= 0.6 and all(
        areas["tenure", model] < areas["none", model] for model in ALGORITHMS
    )


def reasons_add_up(rows: list) -> bool:
    rest = {
        row.phone_number: row.churn_probability - row.base_probability for row in rows
    }
    for row in rows:
        rest[row.phone_number] -= row.contribution
    return len(rows) == 10 * len(rest) and max(map(abs, rest.values())) < 1e-9


def matrices_are_whole(rows: list) -> bool:
    counted = defaultdict(int)
    for row in rows:
        counted[row.model, row.training_set, row.actual_target_value] += row.value
    cells = product(ALGORITHMS, ("full", "undersampled"), (0, 1), (0, 1))
    return sorted(row[:4] for row in rows) == sorted(cells) and all(
        counted[r[:3]] == r.actual_total for r in rows
    )


def cut_offs_add_up(rows: list) -> bool:
    reached, contacted = (
        list(accumulate(row[name] for row in rows))
        for name in ("churners", "case_count")
    )
    expected = [
        (found / cases, found / reached[-1])
        for found, cases in zip(reached, contacted, strict=True)
    ]
    in_band = all(
        -1e-9 <= row.predicted_rate - row.risk_from <= 0.01 + 1e-9 for row in rows
    )
    half_way = next(row for row in rows if row.churn_recall >= 0.5)
    ranks_leavers_first = half_way.churn_precision > 1.5 * rows[-1].churn_precision
    return in_band and ranks_leavers_first and [row[-2:] for row in rows] == expected


# For each query: its models, each as algorithm and training cases; its columns; and what must hold of its rows.
EXPECTED = {
    queries.churn_leakage_study: (
        list(product(ALGORITHMS, [FULL_TRAIN_SQL] * 5)),
        "correction model test_cases test_churners service_cases tenure_sum accuracy auc",
        tenure_leaks,
    ),
    queries.churn_model_tuning: (
        list(
            product(
                [DECISION_TREE, RANDOM_FOREST], [FULL_TRAIN_SQL, *TRAIN_SQL_BY_FOLD * 3]
            )
        ),
        "model max_depth fold fold_cases fold_churners auc chosen",
        lambda rows: fmean(row.auc for row in rows if row.chosen)
        >= fmean(row.auc for row in rows)
        > 0.65,
    ),
    queries.churn_model_study: (
        list(product(ALGORITHMS, [FULL_TRAIN_SQL, UNDERSAMPLED_TRAIN_SQL])),
        "model training_set training_cases test_cases test_churners baseline_accuracy accuracy churn_precision "
        "churn_recall",
        lambda rows: all(
            row.churn_precision > 2 * (1 - row.baseline_accuracy) for row in rows
        ),
    ),
    queries.churn_confusion_matrices: (
        list(product(ALGORITHMS, [FULL_TRAIN_SQL, UNDERSAMPLED_TRAIN_SQL])),
        "model training_set actual_target_value predicted_target_value value actual_total",
        matrices_are_whole,
    ),
    queries.churn_risk_bands: (
        list(product([RANDOM_FOREST], TRAIN_SQL_BY_CUTOFF_MONTH.values())),
        "risk_from case_count churners predicted_rate churn_rate churn_precision churn_recall",
        cut_offs_add_up,
    ),
    queries.churn_undersampled_models: (
        list(product(ALGORITHMS, [UNDERSAMPLED_TRAIN_SQL])),
        f"model {PREDICTION_COLUMNS}",
        lambda rows: separates(rows, "model"),
    ),
    queries.churn_decision_tree: (
        [(DECISION_TREE, FULL_TRAIN_SQL)],
        PREDICTION_COLUMNS,
        separates,
    ),
    queries.churn_naive_bayes: (
        [(NAIVE_BAYES, FULL_TRAIN_SQL)],
        PREDICTION_COLUMNS,
        separates,
    ),
    queries.churn_random_forest: (
        [(RANDOM_FOREST, FULL_TRAIN_SQL)],
        PREDICTION_COLUMNS,
        separates,
    ),
    queries.churn_risk_end_to_end: (
        [(RANDOM_FOREST, FULL_TRAIN_SQL)],
        "phone_number month_num case_id split churned churn_probability",
        lambda rows: separates(rows, "split"),
    ),
    queries.churn_feature_importance: (
        [(RANDOM_FOREST, FULL_TRAIN_SQL)],
        "attribute_name importance importance_rank",
        lambda rows: rows[0].attribute_name == "years_under_contract",
    ),
    queries.churn_lift_deciles: (
        [(RANDOM_FOREST, FULL_TRAIN_SQL)],
        "decile case_count churners lift",
        lambda rows: rows[0].lift > 2,
    ),
    queries.churn_tree_rules: (
        [(DECISION_TREE, FULL_TRAIN_SQL)],
        "rule_id rule case_count churners churn_rate test_cases test_churn_rate",
        lambda rows: rows[0].churn_rate > 0.5 > 10 * rows[-1].churn_rate,
    ),
    queries.churn_retention_list: (
        [(RANDOM_FOREST, TRAIN_SQL_BY_CUTOFF_MONTH[4])],
        "phone_number churn_probability risk_rank",
        lambda rows: max(rows, key=lambda row: row.churn_probability).risk_rank == 1,
    ),
    queries.churn_risk_reasons: (
        [(RANDOM_FOREST, TRAIN_SQL_BY_CUTOFF_MONTH[4])],
        "phone_number attribute_name churn_probability base_probability contribution reason_rank",
        reasons_add_up,
    ),
    queries.churn_monthly_backtest: (
        list(product([RANDOM_FOREST], TRAIN_SQL_BY_CUTOFF_MONTH.values())),
        "month_start phone_number churned churn_probability",
        lambda rows: separates(rows, "month_start"),
    ),
}


@pytest.fixture(scope="module")
def runs(request, spark, large_folder) -> Iterator[dict[Callable, Future]]:
    """The rows of each query, and the algorithm and number of cases of every model that it trained."""
    trained = defaultdict(list)
    original = ChurnModel.train

    def train(training, settings, preparation) -> ChurnModel:
        trained[spark.sparkContext.getLocalProperty("query")].append(
            (settings.algorithm, training.count())
        )
        return original(training, settings, preparation)

    def run(query: Callable) -> tuple[list, list]:
        spark.sparkContext.setLocalProperty("query", query.__name__)
        return query(spark, large_folder).collect(), trained[query.__name__]

    with patch.object(ChurnModel, "train", train), started_for_selected_queries(
        request, run
    ) as started:
        yield started


@pytest.mark.parametrize("query", EXPECTED)
def test_models_columns_and_quality(runs, large_folder, query):
    (models, columns, holds), (rows, trained) = EXPECTED[query], runs[query].result()
    case_sets = {cases for _, cases in models}
    sizes = {
        cases: fetch_sql_rows(f"SELECT count(*) FROM {cases}", large_folder)[0][0]
        for cases in case_sets
    }
    assert sorted(trained) == sorted(
        (algorithm, sizes[cases]) for algorithm, cases in models
    )
    assert list(rows[0].asDict()) == columns.split()
    assert holds(rows)


@pytest.mark.parametrize("query", [queries.churn_leakage_study])
def test_the_uncorrected_test_set_is_that_of_the_case_table(runs, large_folder, query):
    figures = "count(*), sum(churned), sum(made_custserv), sum(years_under_contract)"
    held_out = f"({CASE_TABLE}) SEMI JOIN (FROM ({SPLIT_BY_CASE}) WHERE bucket <= 20) USING (case_id)"
    found = {row[2:6] for row in runs[query].result()[0] if row.correction == "none"}
    assert found == set(
        fetch_sql_rows(f"SELECT {figures} FROM {held_out}", large_folder)
    )


@pytest.mark.parametrize("query", [queries.churn_risk_reasons])
def test_a_service_call_raises_the_risk(runs, large_folder, query):
    april = f"SELECT phone_number, made_custserv FROM ({POINT_IN_TIME_CASES}) WHERE month(month_start) = 4"
    called = dict(fetch_sql_rows(april, large_folder))
    rows = runs[query].result()[0]
    moves = [
        (called[row.phone_number], row.contribution)
        for row in rows
        if row.attribute_name == "made_custserv"
    ]
    assert (
        fmean(move for flag, move in moves if flag)
        > 0
        > fmean(move for flag, move in moves if not flag)
    )
