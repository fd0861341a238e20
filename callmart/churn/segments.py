"""Customer segmentation using k-means on call type usage shares."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice, repeat

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.operators.frames import materialize, small_frame
from callmart.warehouse.records import CallType, is_call_type

SHARE_COLUMNS = [f"{call_type.name.lower()}_share" for call_type in CallType]
NUM_SEGMENTS = 5

# Clustering has converged when at most this fraction of customers is closer to another cluster's centroid.
CONVERGENCE_TOLERANCE = 0.005

Point = Sequence[float]


@dataclass(frozen=True)
class Segment:
    """The size and centroid of the cluster of customers whose usage shares are nearest to ``seed``."""

    seed: Point
    size: int
    centre: Point


def compute_usage_shares(records_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Compute the share of records per known call type for each customer with calls."""
    shares = [
        F.count_if(is_call_type(call_type)) / F.count("*") for call_type in CallType
    ]
    shares_df = (
        records_df.filter(
            F.col("call_type").isin([call_type.value for call_type in CallType])
        )
        .groupBy("phone_number")
        .agg(
            *(
                share.alias(name)
                for share, name in zip(shares, SHARE_COLUMNS, strict=True)
            )
        )
    )
    return shares_df.join(customers_df.select("phone_number"), "phone_number")


def fit_segments(
    shares_df: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 0,
    max_refinements: int | None = None,
) -> list[Segment]:
    """Cluster usage share vectors with k-means and return the segments, largest first.

    With at most ``num_segments`` distinct vectors, each becomes its own segment.

    MLlib clusters the distinct vectors, weighted by customer count. It guarantees neither non-empty clusters
    nor stable assignments, so its result is refined until both hold. Each refinement reduces the sum of
    squared distances, so the loop terminates. Set ``max_refinements`` to fail after that many iterations.
    """
    points_df = materialize(
        shares_df.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("weight")), "mixes"
    )
    centroids = [
        list(row) for row in points_df.select(*SHARE_COLUMNS).take(num_segments + 1)
    ]
    if len(centroids) <= num_segments:
        return _compute_segments(points_df, centroids) if centroids else []

    features_df = points_df.select(
        array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "weight"
    )
    model = KMeans(
        k=num_segments, weightCol="weight", maxIter=100, tol=1e-3, seed=seed
    ).fit(features_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    for _ in islice(repeat(None), max_refinements):
        segments = _compute_segments(points_df, centroids)
        centroids = [segment.centre for segment in segments]
        if len(segments) < num_segments:
            centroids.append(_find_farthest_point(points_df, centroids))
        elif _has_converged(points_df, segments):
            return segments
    raise RuntimeError(f"The segments did not settle in {max_refinements} refinements.")


def assign_segments(shares_df: DataFrame, segments: Sequence[Segment]) -> DataFrame:
    """Add each customer's 1-based ``segment`` and the Euclidean ``distance`` to its centroid."""
    squared_distances = _squared_distances([segment.centre for segment in segments])
    assigned_df = shares_df.withColumn(
        "segment", _nearest_centroid([segment.seed for segment in segments])
    )
    return assigned_df.withColumn(
        "distance", F.sqrt(F.element_at(squared_distances, F.col("segment")))
    )


def segment_centres(spark: SparkSession, segments: Sequence[Segment]) -> DataFrame:
    """Return one row per segment with its customer count and centroid."""
    rows = [
        (segment_id, segment.size, *segment.centre)
        for segment_id, segment in enumerate(segments, start=1)
    ]
    return small_frame(
        spark,
        rows,
        "segment int, customers bigint, "
        + ", ".join(f"{name} double" for name in SHARE_COLUMNS),
    )


def _compute_segments(points_df: DataFrame, seeds: Sequence[Point]) -> list[Segment]:
    weighted_means = [
        F.sum(F.col(name) * F.col("weight")) / F.sum("weight") for name in SHARE_COLUMNS
    ]
    clusters = sorted(
        points_df.groupBy(_nearest_centroid(seeds))
        .agg(F.sum("weight"), F.array(*weighted_means))
        .collect()
    )
    segments = [
        Segment(seeds[segment_id - 1], size, centroid)
        for segment_id, size, centroid in clusters
    ]
    return sorted(segments, key=lambda segment: -segment.size)


def _has_converged(points_df: DataFrame, segments: Sequence[Segment]) -> bool:
    is_reassigned = _nearest_centroid(
        [segment.seed for segment in segments]
    ) != _nearest_centroid([segment.centre for segment in segments])
    reassigned_count = (
        points_df.filter(is_reassigned).agg(F.sum("weight")).first()[0] or 0
    )
    return reassigned_count <= CONVERGENCE_TOLERANCE * sum(
        segment.size for segment in segments
    )


def _find_farthest_point(points_df: DataFrame, centroids: Sequence[Point]) -> Point:
    return points_df.agg(
        F.max_by(F.array(*SHARE_COLUMNS), F.array_min(_squared_distances(centroids)))
    ).first()[0]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the nearest centroid. Tie-breaking is independent of input order."""
    sorted_indices = sorted(
        range(1, len(centroids) + 1), key=lambda index: centroids[index - 1]
    )
    distances = _squared_distances(sorted(centroids))
    position = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.element_at(F.lit(sorted_indices).cast("array<int>"), position)


def _squared_distances(centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        diffs = F.zip_with(
            F.array(*SHARE_COLUMNS), centroid, lambda share, mean: share - mean
        )
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return F.transform(
        F.lit(list(centroids)).cast("array<array<double>>"), squared_distance
    )
