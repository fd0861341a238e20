"""Alerts for phone inactivity, an early indicator of churn.

Each phone's calls are grouped into sessions separated by long inactivity gaps. A new call can only extend a session,
start one or merge two, so each session's first and last call time is the only state needed, however late rows arrive.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmart.functions.flags import flag
from callmart.operators.frames import materialize
from callmart.operators.joins import sparse_lookup
from callmart.session import run_concurrently
from callmart.sources.store import Output, Store
from callmart.streaming.sink import publish_batches

SESSIONS_TABLE = "calling_spells"
ALERTS_TABLE = "silence_alerts"
INACTIVITY_DAYS = 14


def aggregate_call_spans(
    traffic: DataFrame, gap_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Aggregate calls to ``phone_number, first_call, last_call`` per time bucket of ``gap_days`` days.

    A bucket is too short to contain an inactivity gap. Only a few rows per phone remain, even for high-volume callers.
    """
    return (
        traffic.dropna(subset=["phone_number", "call_time"])
        .groupBy(
            "phone_number",
            F.floor(F.unix_date(F.col("call_time").cast("date")) / gap_days).alias(
                "block"
            ),
        )
        .agg(
            F.min("call_time").alias("first_call"),
            F.max("call_time").alias("last_call"),
        )
        .drop("block")
    )


def calling_spells(spans: DataFrame, gap_days: int = INACTIVITY_DAYS) -> DataFrame:
    """Sessionize by merging each phone's call spans and existing sessions that are less than ``gap_days`` apart."""
    bounds = [
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
    ]
    phone_window = Window.partitionBy("phone_number").orderBy("first_call")
    previous_end = F.max("last_call").over(
        phone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "ends_silence",
            flag(F.col("first_call") - previous_end >= timedelta(days=gap_days)),
        )
        .withColumn("spell", F.sum("ends_silence").over(phone_window))
        .groupBy("phone_number", "spell")
        .agg(*bounds)
        .drop("spell")
    )


def find_inactivity_gaps(
    sessions: DataFrame, as_of: Column, gap_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return the gaps between sessions, plus ongoing gaps that have lasted at least ``gap_days`` at ``as_of``."""
    resumed_at = F.lead("first_call").over(
        Window.partitionBy("phone_number").orderBy("first_call")
    )
    gaps = sessions.select(
        "phone_number",
        F.col("last_call").alias("silent_from"),
        resumed_at.alias("resumed_at"),
    )
    return gaps.filter(
        F.col("resumed_at").isNotNull()
        | (as_of - F.col("silent_from") >= timedelta(days=gap_days))
    )


def start_silence_alerts(
    traffic: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``silence_alerts``. A late row in a gap splits, shortens or retracts its alert.

    Ongoing gaps are measured against the latest call time across all phones.
    """

    def process_batch(batch: DataFrame) -> list[Output]:
        if SESSIONS_TABLE in store:
            return _update_tables(
                store, materialize(aggregate_call_spans(batch), "spans")
            )
        sessions = store.write(
            SESSIONS_TABLE, calling_spells(aggregate_call_spans(batch))
        )
        return [
            sessions,
            store.write(
                ALERTS_TABLE,
                find_inactivity_gaps(
                    store.scan(sessions), _latest_call(store.scan(sessions))
                ),
            ),
        ]

    return publish_batches(
        "silence",
        traffic.select("phone_number", "call_time"),
        store,
        process_batch,
        interval,
    )


def _update_tables(store: Store, spans: DataFrame) -> list[Output]:
    """Recompute sessions and alerts for phones that have new calls or have just reached the inactivity threshold."""
    stored_sessions = store.read(SESSIONS_TABLE)
    prev_as_of = _latest_call(stored_sessions)
    as_of = F.greatest(prev_as_of, _latest_call(spans))
    expiry = F.col("last_call") + timedelta(days=INACTIVITY_DAYS)
    newly_expired = stored_sessions.filter((expiry > prev_as_of) & (expiry <= as_of))
    phones = materialize(
        spans.union(newly_expired).select("phone_number").distinct(), "phones"
    )

    def read_affected(table: str) -> DataFrame:
        return sparse_lookup(store.read(table), phones, ["phone_number"], "left_semi")

    def replace(table: str, key: str, old: DataFrame, new: DataFrame) -> Output:
        return store.extended(
            store.write_changes(table, new, ["phone_number", key], removed=old)
        )

    old_sessions = materialize(read_affected(SESSIONS_TABLE), "spells")
    sessions = calling_spells(spans.union(old_sessions))
    return run_concurrently(
        store.spark,
        lambda: replace(SESSIONS_TABLE, "first_call", old_sessions, sessions),
        lambda: replace(
            ALERTS_TABLE,
            "silent_from",
            read_affected(ALERTS_TABLE),
            find_inactivity_gaps(sessions, as_of),
        ),
    )


def _latest_call(spans: DataFrame) -> Column:
    return F.lit(spans.agg(F.max("last_call").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
