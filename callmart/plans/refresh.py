"""Incremental warehouse refresh: build once, then ingest call files, apply late calls and publish the reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.functions import money
from callmart.functions.dates import DAY_PART_STARTS
from callmart.operators.frames import union_all
from callmart.periods import DEFAULT_WINDOW, ObservationWindow
from callmart.plans.maintenance import apply_late_calls
from callmart.plans.report_pack import publish_reports
from callmart.plans.warehouse_build import WAREHOUSE_SOURCES, build_warehouse
from callmart.sources.store import Store
from callmart.sources.tables import Sources
from callmart.streaming.rating import Rater, start_call_file_rating
from callmart.warehouse.pricing import CALL_MONTH, FACT_TABLE
from callmart.warehouse.stored import DATE_TABLE


def refresh_warehouse(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    reports_folder: str,
    as_of: date,
    day_parts: Sequence[int] = DAY_PART_STARTS,
    window: ObservationWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Refresh the warehouse and its reports, and return monthly totals of the stored data after each ``stage``.

    After each stage the star schema matches a full rebuild with the changes applied so far. The warehouse is rebuilt
    only if its sources or settings have changed since the last build. The other stages track which inputs they have
    processed, so the job is safe to run nightly or to rerun after an interruption.
    """
    sources, store = Sources(spark, input_folder), Store(spark, warehouse_folder)
    build_metadata = {
        "as_of": str(as_of),
        "day_parts": list(day_parts),
        "inputs": sources.fingerprint(WAREHOUSE_SOURCES),
    }
    if any(store.notes.get(key) != value for key, value in build_metadata.items()):
        store = build_warehouse(
            spark, input_folder, warehouse_folder, as_of, day_parts=day_parts
        )
    stage_summaries = [_summarize_stored_months(store, "built")]
    rater = Rater.of_warehouse(store)

    start_call_file_rating(sources.stream("call_file_lines"), rater).awaitTermination()
    stage_summaries.append(_summarize_stored_months(store, "streamed"))

    apply_late_calls(
        store, sources.read("late_calls"), rater.customers, rater.call_rates
    )
    stage_summaries.append(_summarize_stored_months(store, "corrected"))

    publish_reports(spark, warehouse_folder, reports_folder, window)
    return union_all(stage_summaries)


def _summarize_stored_months(store: Store, stage: str) -> DataFrame:
    fact_totals = (
        store.read(FACT_TABLE)
        .groupBy(CALL_MONTH)
        .agg(
            F.count("*").alias("record_count"),
            F.count("total_cost").alias("priced_count"),
            F.count_distinct("phone_number").alias("callers"),
            money.total("total_cost").alias("revenue"),
        )
    )
    date_counts = (
        store.read(DATE_TABLE).groupBy(CALL_MONTH).agg(F.count("*").alias("date_rows"))
    )
    monthly_summary = fact_totals.join(date_counts, CALL_MONTH, "left").fillna(
        0, "date_rows"
    )
    return monthly_summary.select(F.lit(stage).alias("stage"), "*").withColumnRenamed(
        CALL_MONTH, "month_start"
    )
