"""Approximate aggregations using fixed-size sketches, for when exact results need too costly a shuffle or sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmart.functions import dates
from callmart.operators.frames import materialize
from callmart.reports.revenue import revenue_by_customer

# 2**15 registers give a standard error of 0.6%, making a 5% error extremely unlikely.
HLL_PRECISION = 15
# A quantile's rank error is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
COST_PERCENTILES = [50, 90, 99]
HEAVY_CALLER_SHARE = 0.005


def approx_active_callers(traffic: DataFrame) -> DataFrame:
    """Estimate the number of distinct callers per day, per calendar month and overall.

    HyperLogLog sketches are built in one pass at daily grain, then merged for the monthly and overall estimates.
    """
    # Hash the phone number because the sketch ignores empty strings.
    daily_sketch = F.hll_sketch_agg(F.xxhash64("phone_number"), HLL_PRECISION)
    sketches_by_day = (
        traffic.dropna(subset=["phone_number", "call_time"])
        .groupBy(F.col("call_time").cast("date").alias("day"))
        .agg(daily_sketch.alias("sketch"))
    )
    starts = {
        "day": F.col("day"),
        "month": dates.month_start(F.col("day")),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    # A sketch's running estimate depends on row order. Union it with itself to make the estimate order-independent.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return (
        sketches_by_day.select(F.inline(F.array(*periods)), "sketch")
        .groupBy("grain", "period_start")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("grain", "period_start", estimate.alias("callers"))
    )


def approx_cost_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile call cost for each call type."""
    quantiles = F.percentile_approx(
        "total_cost",
        [percentile / 100 for percentile in COST_PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        fact.groupBy("call_type")
        .agg(F.count("total_cost").alias("priced_count"), quantiles.alias("cost"))
        .filter(F.col("priced_count") > 0)
        .withColumn("percentile", F.lit(COST_PERCENTILES))
        .select(
            "call_type", "priced_count", F.inline(F.arrays_zip("percentile", "cost"))
        )
        .select("call_type", "percentile", "priced_count", "cost")
    )


def approx_revenue_percentile(usage: DataFrame) -> DataFrame:
    """Return each paying customer's exact revenue and approximate percentile (1 to 100), without a global sort."""
    revenues = materialize(revenue_by_customer(usage), "revenues")
    boundaries = F.percentile_approx(
        "revenue", [percentile / 100 for percentile in range(1, 100)], QUANTILE_ACCURACY
    )
    with_boundaries = revenues.withColumn("cuts", revenues.agg(boundaries).scalar())
    bucket_index = F.size(
        F.filter("cuts", lambda boundary: boundary < F.col("revenue"))
    )
    return with_boundaries.select(
        "phone_number", "revenue", (bucket_index + 1).alias("percentile")
    )


def approx_heavy_callers(
    traffic: DataFrame, min_share: float = HEAVY_CALLER_SHARE
) -> DataFrame:
    """Find heavy hitters, such as switchboards, with over ``min_share`` of raw rows with a non-null phone number.

    A Misra-Gries sketch returns at most ``2 / min_share`` candidates, with no false negatives. A second scan
    counts the candidates and groups all other numbers under a null key, to avoid shuffling one row per number.
    """
    phone = F.col("phone_number")
    phones = traffic.select(phone).filter(phone.isNotNull())
    candidates = phones.freqItems(["phone_number"], min_share / 2).first()[0]
    counts = phones.groupBy(
        F.when(phone.isin(candidates), phone).alias("phone_number")
    ).agg(F.count("*").alias("estimated_rows"))
    with_total = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy())
    )
    return with_total.filter(
        phone.isNotNull() & (F.col("estimated_rows") > min_share * F.col("total_rows"))
    )
