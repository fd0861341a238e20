"""Usage data for the revenue, billing and traffic reports.

A usage row holds a record count, the first and last call times and, for priced records, the total cost.
These measures can be re-aggregated, so a report returns the same result on record-level data as on a
summary at any grain that includes its grouping columns. A standalone report reads the records directly; a
report pack shares two summaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.functions import dates, money
from callmart.warehouse.pricing import CALL_MONTH

# These grains cover every report except itemized bills. The DAY_GRAIN summary does not grow with call volume.
DAY_GRAIN = ("call_date", "month_num", "time_of_day", "plan_id", "call_type")
PHONE_GRAIN = ("phone_number", "month_num")


def build_usage(
    records: DataFrame, day_part_starts: Sequence[int] = dates.DAY_PART_STARTS
) -> DataFrame:
    """Build one usage row per record, adding calendar columns and the measures that do not depend on pricing."""
    call_time = F.col("call_time")
    return records.withColumns(
        {
            "call_date": call_time.cast("date"),
            "month_num": F.month(call_time),
            "time_of_day": dates.time_of_day(call_time, day_part_starts),
            "record_count": F.lit(1).cast("long"),
            "first_call": call_time,
            "last_call": call_time,
        }
    )


def build_priced_usage(
    fact: DataFrame, day_part_starts: Sequence[int] = dates.DAY_PART_STARTS
) -> DataFrame:
    """Build one usage row per fact row, including ``priced_count`` and ``revenue``."""
    cost = F.col("total_cost")
    return build_usage(fact, day_part_starts).withColumns(
        {"priced_count": cost.isNotNull().cast("long"), "revenue": cost}
    )


def summarize(usage: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate priced usage to the given ``grain``."""
    return usage.groupBy(*grain).agg(
        F.sum("record_count").alias("record_count"),
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
        F.sum("priced_count").alias("priced_count"),
        revenue(),
    )


def filter_by_call_time(usage: DataFrame, month_num: int | None = None) -> DataFrame:
    """Keep records with a call time, optionally for one month. Uses partition pruning on a persisted fact table."""
    if month_num is None:
        return usage.filter(F.col("month_num").isNotNull())
    if month_num not in range(1, 13):
        raise ValueError("A month number is between 1 and 12.")
    return usage.filter(
        (F.month(CALL_MONTH) if CALL_MONTH in usage.columns else F.col("month_num"))
        == month_num
    )


def revenue() -> Column:
    """Sum the non-null costs. The result is null if no record was priced."""
    return money.total("revenue").alias("revenue")


def average_cost() -> Column:
    """Average the non-null costs, including free calls and refunds."""
    return money.ratio(F.sum("revenue"), F.sum("priced_count"), money.MONEY_TYPE).alias(
        "average_cost"
    )


def total_calls() -> Column:
    """Count the records of all call types, whether priced or not."""
    return F.sum("record_count").alias("total_calls")


def month_name() -> Column:
    """Return the month name for ``month_num``."""
    return dates.month_name(F.col("month_num")).alias("month_name")


def month_start() -> Column:
    """Truncate ``call_date`` to the first day of the month, for reports that group by both year and month."""
    return dates.month_start(F.col("call_date")).alias("month_start")
