"""Distributed ``rank``, ``ntile`` and ``lead`` for window partitions that are too large for one task.

Spark processes each window partition in a single task, which fails for a global ranking of customers or for a hot
key with a third of the rows. These operators range-partition the data into buckets of roughly equal size. Window
functions run within each bucket, and a per-bucket summary supplies offsets and boundary values from the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.operators.frames import materialize

RANGE_BUCKET = "_slice"


def with_rank(
    df: DataFrame, output_col: str, measure: str, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col`` with each row's 1-based rank by descending ``measure`` in its ``within`` group.

    Ties share a rank and leave a gap; nulls come last. ``key`` uniquely identifies rows in a group, so even a very
    large tie can be spread over many buckets. The ``within`` columns must not be null.
    """
    bucketed = with_range_bucket(df, [*within, F.desc(measure), key])
    local_rank = F.rank().over(
        Window.partitionBy(RANGE_BUCKET, *within).orderBy(F.desc(measure))
    )
    ranked = bucketed.withColumn("_local_rank", local_rank)

    # Only a bucket's top value can continue a tie from an earlier bucket, where it was the bottom value.
    group_window = Window.partitionBy(*within).orderBy(RANGE_BUCKET)
    rows_before = F.sum("size").over(group_window) - F.col("size")
    bottom_rank = F.min(F.col("_rows_before") + F.col("last_rank")).over(
        Window.partitionBy(*within, "bottom")
    )
    continues_tie = F.lag("bottom").over(group_window).eqNullSafe(F.col("top"))
    bucket_summary = (
        ranked.groupBy(RANGE_BUCKET, *within)
        .agg(
            F.count("*").alias("size"),
            F.max(measure).alias("top"),
            F.max_by(measure, "_local_rank").alias("bottom"),
            F.max("_local_rank").alias("last_rank"),
        )
        .withColumn("_rows_before", rows_before)
        .withColumn("bottom_rank", bottom_rank)
        .withColumn(
            "_tie_rank", F.when(continues_tie, F.lag("bottom_rank").over(group_window))
        )
        .select(RANGE_BUCKET, *within, "_rows_before", "_tie_rank")
    )
    tie_rank = F.when(F.col("_local_rank") == 1, F.col("_tie_rank"))
    rank = F.coalesce(tie_rank, F.col("_rows_before") + F.col("_local_rank"))
    return ranked.join(bucket_summary, [RANGE_BUCKET, *within]).select(
        *df.columns, rank.alias(output_col)
    )


def with_ntile(
    df: DataFrame, output_col: str, order: Sequence[Column | str], tiles: int
) -> DataFrame:
    """Add ``output_col`` with the equivalent of ``ntile(tiles)`` over all rows sorted by ``order``.

    Tile sizes differ by at most one row, with larger tiles first. ``order`` must have no ties.
    """
    bucketed = with_range_bucket(df, order)
    bucket_sizes = bucketed.groupBy(RANGE_BUCKET).agg(F.count("*").alias("size"))
    bucket_summary = bucket_sizes.select(
        RANGE_BUCKET,
        (F.sum("size").over(Window.orderBy(RANGE_BUCKET)) - F.col("size")).alias(
            "_rows_before"
        ),
        F.sum("size").over(Window.partitionBy()).alias("_all_rows"),
    )
    numbered = bucketed.withColumn(
        "_local_number",
        F.row_number().over(Window.partitionBy(RANGE_BUCKET).orderBy(*order)),
    )

    row_index = F.col("_rows_before") + F.col("_local_number") - 1
    base_size = F.floor(F.col("_all_rows") / tiles)
    n_large_tiles = F.col("_all_rows") % tiles
    in_large_tile = row_index < n_large_tiles * (base_size + 1)
    tile_index = F.when(in_large_tile, row_index / (base_size + 1)).otherwise(
        (row_index - n_large_tiles) / base_size
    )
    return numbered.join(bucket_summary, RANGE_BUCKET).select(
        *df.columns, (tile_index.cast("int") + 1).alias(output_col)
    )


def with_lead(
    df: DataFrame, output_col: str, value_col: str, key: str, order: Sequence[str]
) -> DataFrame:
    """Add ``output_col`` with the equivalent of ``lead(value_col)`` per ``key``, in ascending ``order``.

    The last row of each key gets null. ``order`` must have no ties within a key.
    """
    bucketed = with_range_bucket(df, [key, *order])
    first_row = F.min_by(F.struct(key, value_col), F.struct(key, *order))
    bucket_summary = (
        bucketed.groupBy(RANGE_BUCKET)
        .agg(first_row.alias("head"))
        .select(
            RANGE_BUCKET,
            F.lead("head").over(Window.orderBy(RANGE_BUCKET)).alias("_next_head"),
        )
    )
    window = Window.partitionBy(RANGE_BUCKET).orderBy(key, *order)
    joined = bucketed.withColumn(
        "_next_row", F.lead(F.struct(key, value_col)).over(window)
    ).join(bucket_summary, RANGE_BUCKET)
    next_row = F.coalesce("_next_row", "_next_head")
    return joined.select(
        *df.columns,
        F.when(next_row[key].eqNullSafe(F.col(key)), next_row[value_col]).alias(
            output_col
        )
    )


def with_range_bucket(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal buckets and add the bucket ID as :data:`RANGE_BUCKET`."""
    # Range boundaries are sampled, so materialize the buckets to keep them consistent across reads.
    return materialize(
        df.repartitionByRange(*order).withColumn(RANGE_BUCKET, F.spark_partition_id()),
        "slices",
    )
