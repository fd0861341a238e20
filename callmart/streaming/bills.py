"""Streaming updates of month-to-date bills and churn scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmart.churn.cases import (
    POINT_IN_TIME_KEY,
    USAGE_FLAGS,
    aggregate_calendar_usage,
    point_in_time_cases,
)
from callmart.churn.models import ChurnModel
from callmart.functions import money
from callmart.operators.frames import materialize
from callmart.operators.joins import sparse_lookup
from callmart.periods import ObservationWindow
from callmart.sources.store import Output, Store
from callmart.streaming.rating import Rater, RatedBatch
from callmart.streaming.sink import publish_batches

BILLS_TABLE = "running_bills"
BILL_COLUMNS = [*POINT_IN_TIME_KEY, "total_calls", "revenue", "last_call"]
SCORES_TABLE = "running_scores"


def start_monthly_bills(
    traffic: DataFrame, rater: Rater, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the fact table and ``running_bills`` (one row per customer and calendar month)."""
    store = rater.store

    def process_batch(batch: DataFrame) -> list[Output]:
        rated = rater.rate(batch)
        return [
            *rated.tables,
            _write_upsert(store, BILLS_TABLE, _compute_changed_bills(rater, rated)),
        ]

    return publish_batches("bills", traffic, store, process_batch, interval)


def start_churn_scoring(
    traffic: DataFrame,
    rater: Rater,
    model: ChurnModel,
    window: ObservationWindow,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each active customer's month-to-date churn score in ``running_scores``.

    Each batch rescores only the cases whose bill changed. The rater's customers must be the full dimension.
    """
    store = rater.store

    def process_batch(batch: DataFrame) -> list[Output]:
        rated = rater.rate(batch)
        bills = materialize(_compute_changed_bills(rater, rated), "changed-bills")
        cases = point_in_time_cases(bills, rated.callers, window, include_silent=False)
        scores = model.score(cases).select(
            *POINT_IN_TIME_KEY, "total_calls", "churn_probability"
        )
        return [
            *rated.tables,
            _write_upsert(store, BILLS_TABLE, bills),
            _write_upsert(store, SCORES_TABLE, scores),
        ]

    return publish_batches("scores", traffic, store, process_batch, interval)


def _compute_changed_bills(rater: Rater, rated: RatedBatch) -> DataFrame:
    """Compute the bills affected by new records. The first batch also backfills from the existing fact table."""
    store = rater.store
    if BILLS_TABLE not in store:
        fact = store.scan(store.extended(rated.new_records))
        return aggregate_calendar_usage(fact).join(
            rater.customers.select("phone_number"), "phone_number"
        )

    usage = aggregate_calendar_usage(store.scan(rated.new_records))
    increments = materialize(
        usage.join(rated.callers.select("phone_number"), "phone_number"),
        "bill-additions",
    )
    existing_bills = store.scan(store[BILLS_TABLE].only(rated.new_records.folders))
    return (
        increments.unionByName(
            sparse_lookup(existing_bills, increments, POINT_IN_TIME_KEY, "left_semi")
        )
        .groupBy(*POINT_IN_TIME_KEY)
        .agg(
            F.sum("total_calls").alias("total_calls"),
            money.total("revenue").alias("revenue"),
            *(F.max(name).alias(name) for name in ["last_call", *USAGE_FLAGS]),
        )
    )


def _write_upsert(store: Store, table: str, df: DataFrame) -> Output:
    return store.extended(
        store.write_changes(table, df, POINT_IN_TIME_KEY, partition_by="month_start")
    )
