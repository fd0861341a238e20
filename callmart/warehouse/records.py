"""Normalize, union and deduplicate the three raw call feeds into a single table."""

from collections.abc import Callable
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.operators.frames import union_all


class CallType(IntEnum):
    """Call types used to look up tariffs."""

    PEAK = 1
    OFF_PEAK = 2
    INTERNATIONAL = 3
    ROAMING = 4
    VOICEMAIL = 5
    SERVICE = 6


# Peak hours are 09:00 (inclusive) to 17:00 (exclusive), every day of the week.
PEAK_HOURS = (9, 17)

# All five columns form the deduplication key, because the telephone exchange sometimes reuses connection IDs.
RECORD_COLUMNS = ["connection_id", "phone_number", "call_time", "duration", "call_type"]

# Maps each feed to the column that counts its source rows per record.
FEED_COUNTS = {
    "calls": "calls_rows",
    "voicemails": "voicemail_rows",
    "customer_service": "service_rows",
}


def is_call_type(call_type: CallType) -> Column:
    """Return a predicate matching rows with the given ``call_type``."""
    return F.col("call_type") == call_type.value


def classify_calls(
    calls: DataFrame, peak_hours: tuple[int, int] = PEAK_HOURS
) -> DataFrame:
    """Replace the roaming and international flags with a ``call_type`` column.

    Roaming takes precedence over international. Off-peak requires both flags to be exactly ``FALSE`` and a
    non-null call time, so ambiguous calls default to peak.
    """
    roaming = F.col("is_roaming")
    international = F.col("is_international")
    hour = F.hour("call_time")
    outside_peak = (hour < peak_hours[0]) | (hour >= peak_hours[1])
    call_type = (
        F.when(roaming == "TRUE", CallType.ROAMING.value)
        .when(international == "TRUE", CallType.INTERNATIONAL.value)
        .when(
            (roaming == "FALSE") & (international == "FALSE") & outside_peak,
            CallType.OFF_PEAK.value,
        )
        .otherwise(CallType.PEAK.value)
    )
    return calls.withColumn("call_type", call_type.cast("long")).drop(
        "is_international", "is_roaming"
    )


def normalize_feed(df: DataFrame, feed: str) -> DataFrame:
    """Convert a raw feed to the common schema: record columns, per-feed row counts and ``source``."""
    classified = (
        classify_calls(df)
        if feed == "calls"
        else df.withColumnRenamed("call_type_id", "call_type")
    )
    count_columns = [
        F.lit(int(name == feed)).cast("long").alias(column)
        for name, column in FEED_COUNTS.items()
    ]
    return classified.select(
        *RECORD_COLUMNS, *count_columns, F.lit(feed).alias("source")
    )


def union_feeds(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Union the three feeds, keeping duplicates. ``read_table`` may return batch or streaming DataFrames."""
    return union_all(normalize_feed(read_table(feed), feed) for feed in FEED_COUNTS)


def merge_records(traffic: DataFrame) -> DataFrame:
    """Deduplicate the traffic and count each record's source rows per feed.

    The counts give downstream jobs record lineage without rereading the feeds, and are pruned when not
    selected. The shuffle key is the full record, so high-volume phone numbers do not cause skew.
    """
    return traffic.groupBy(*RECORD_COLUMNS).agg(
        *(F.sum(column).alias(column) for column in FEED_COUNTS.values())
    )
