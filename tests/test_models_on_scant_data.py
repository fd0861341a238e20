"""Tests that model jobs return the expected row counts on small edge-case and empty datasets."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future

import pytest
from pyspark.sql import SparkSession

from callmart.churn import queries as churn_queries
from callmart.churn.sql import POINT_IN_TIME_CASES, SPLIT_BY_CASE
from callmart.plans import queries
from tests.support import fetch_sql_rows, started_for_selected_queries

_TEST_CASES = f"(SELECT count(*) FROM ({SPLIT_BY_CASE}) WHERE split = 'test')"
ROW_COUNTS = {
    churn_queries.case_feature_preparation: f"SELECT 11 * count(*) FROM ({SPLIT_BY_CASE})",
    queries.churn_risk_end_to_end: f"SELECT count(*) FROM ({SPLIT_BY_CASE})",
    queries.churn_model_study: "SELECT 6",
    queries.churn_leakage_study: "SELECT 15",
    queries.churn_confusion_matrices: "SELECT 24",
    queries.churn_decision_tree: f"SELECT {_TEST_CASES}",
    queries.churn_naive_bayes: f"SELECT {_TEST_CASES}",
    queries.churn_random_forest: f"SELECT {_TEST_CASES}",
    queries.churn_undersampled_models: f"SELECT 3 * {_TEST_CASES}",
    queries.churn_model_tuning: "SELECT 18",
    queries.churn_feature_importance: "SELECT 11",
    queries.case_feature_drift: "SELECT 10",
    queries.churn_lift_deciles: f"SELECT least(10, {_TEST_CASES})",
    queries.churn_retention_list: f"SELECT count(*) FROM ({POINT_IN_TIME_CASES}) WHERE month(month_start) = 4",
    queries.churn_risk_reasons: f"SELECT 10 * count(*) FROM ({POINT_IN_TIME_CASES}) WHERE month(month_start) = 4",
    queries.churn_monthly_backtest: f"SELECT count(*) FROM ({POINT_IN_TIME_CASES}) WHERE month(month_start) > 1",
}

# Maps each aggregate query to its case count columns and the SQL for their expected total.
CASE_COUNTS = {
    queries.churn_tree_rules: (
        ["case_count", "test_cases"],
        ROW_COUNTS[queries.churn_risk_end_to_end],
    ),
    queries.churn_risk_bands: (
        ["case_count"],
        ROW_COUNTS[queries.churn_monthly_backtest],
    ),
}


@pytest.fixture(scope="module", params=["awkward_folder", "empty_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, folder: str
) -> Iterator[dict[Callable, Future]]:
    with started_for_selected_queries(
        request, lambda query: query(spark, folder).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", ROW_COUNTS)
def test_returns_expected_row_count(results, folder, query):
    assert [(len(results[query].result()),)] == fetch_sql_rows(
        ROW_COUNTS[query], folder
    )


@pytest.mark.parametrize("query", CASE_COUNTS)
def test_case_counts_sum_to_expected_total(results, folder, query):
    columns, count_sql = CASE_COUNTS[query]
    assert [
        (sum(row[name] for row in results[query].result() for name in columns),)
    ] == fetch_sql_rows(count_sql, folder)
