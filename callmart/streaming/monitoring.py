"""Volume and data quality monitoring for the raw feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmart.functions import dates
from callmart.sources.store import Output, Store
from callmart.streaming.sink import publish_batches

TRAFFIC_TABLE = "hourly_traffic"


def hourly_traffic(traffic: DataFrame) -> DataFrame:
    """Count rows, seconds and invalid rows per feed and hour, including duplicates. Accepts a batch or a stream."""
    duration = F.col("duration")
    is_invalid = (
        F.col("phone_number").isNull()
        | F.col("call_time").isNull()
        | duration.isNull()
        | (duration < 0)
    )
    return traffic.groupBy(
        "source", dates.hour_start(F.col("call_time")).alias("hour_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(F.greatest(duration, F.lit(0))).alias("total_seconds"),
        F.count_if(is_invalid).alias("faulty_rows"),
    )


def start_hourly_traffic(
    traffic: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``hourly_traffic``. Spark's state grows by 72 rows a day regardless of volume."""

    def process_batch(changed_hours: DataFrame) -> list[Output]:
        return [store.upserted(TRAFFIC_TABLE, changed_hours, ["source", "hour_start"])]

    return publish_batches(
        "traffic",
        hourly_traffic(traffic),
        store,
        process_batch,
        interval,
        output_mode="update",
    )
