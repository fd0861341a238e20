"""Tests that validate usage segments with an independent k-means convergence check."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from callmart.churn.queries import customer_usage_segments
from callmart.churn.segments import SHARE_COLUMNS, assign_segments, fit_segments
from callmart.operators.frames import small_frame
from callmart.warehouse.sql import WITH_STAR
from tests.support import assert_same_rows, fetch_sql_rows


def assert_converged(rows: list) -> None:
    features = np.array([[row[name] for name in SHARE_COLUMNS] for row in rows])
    labels = np.array([row.segment - 1 for row in rows], dtype=int)
    sizes = np.bincount(labels).tolist()
    assert (
        len(sizes) == min(5, len(set(map(tuple, features))))
        and sizes == sorted(sizes, reverse=True)
        and 0 not in sizes
    )
    assert len(
        {(*vector, segment) for vector, segment in zip(features, labels, strict=True)}
    ) == len(set(map(tuple, features)))
    if rows:
        centroids = np.array(
            [features[labels == segment].mean(axis=0) for segment in range(len(sizes))]
        )
        distances = np.linalg.norm(features[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), labels]
        assert [row.distance for row in rows] == pytest.approx(
            assigned_distances, abs=1e-12
        )
        assert np.mean(distances.min(axis=1) < assigned_distances - 1e-9) <= 0.01


def create_usage_mix_df(spark, peak_shares):
    rows = [(share, 1 - share, 0.0, 0.0, 0.0, 0.0) for share in peak_shares]
    return small_frame(
        spark, rows, ", ".join(f"{name} double" for name in SHARE_COLUMNS)
    )


def test_clusters_customers_by_usage_mix(spark, any_folder):
    share_exprs = ", ".join(
        f"avg((call_type = {call_type})::INTEGER)" for call_type in range(1, 7)
    )
    usage_mix_sql = f"""{WITH_STAR} SELECT phone_number, {share_exprs} FROM records SEMI JOIN customers USING (phone_number)
                WHERE call_type BETWEEN 1 AND 6 GROUP BY 1"""
    rows = customer_usage_segments(spark, any_folder).collect()
    assert_same_rows(
        [row[:7] for row in rows], fetch_sql_rows(usage_mix_sql, any_folder)
    )
    assert_converged(rows)


@pytest.mark.parametrize("different", [1, 5, 6])
def test_converges_on_skewed_data_with_few_distinct_points(spark, different):
    usage_mix_df = create_usage_mix_df(
        spark, [0.0] * 1_000 + [i / 7 for i in range(different)]
    )
    assert_converged(
        assign_segments(usage_mix_df, fit_segments(usage_mix_df)).collect()
    )


def test_converges_from_poor_initial_centroids(spark):
    usage_mix_df = create_usage_mix_df(spark, [i / 12 for i in range(12)])
    with patch.object(
        KMeansModel, "clusterCenters", return_value=[np.zeros(6), np.full(6, 9.0)]
    ):
        segments = fit_segments(usage_mix_df)
    assert_converged(assign_segments(usage_mix_df, segments).collect())
