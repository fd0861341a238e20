"""Verify that every stream converges to the batch result regardless of arrival order, batching and failures."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callmart.churn.cases import aggregate_calendar_usage, point_in_time_cases
from callmart.churn.sql import POINT_IN_TIME_CASES
from callmart.operators.frames import materialize
from callmart.periods import DEFAULT_WINDOW
from callmart.plans.retention import train_before
from callmart.sources.schemas import CALL_FEEDS
from callmart.sources.store import Store
from callmart.sources.tables import Sources
from callmart.streaming import (
    bills,
    contract_history,
    monitoring,
    queries,
    silence,
    sql,
)
from callmart.streaming.rating import Rater, start_call_rating
from callmart.warehouse.pricing import FACT_COLUMNS, FACT_TABLE
from callmart.warehouse.records import union_feeds
from callmart.warehouse.sql import CALL_FACT
from callmart.warehouse.star import Star
from tests.awkward import at
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    crash_in,
    fetch_sql_rows,
    write_input,
)

QueryStarter = Callable[[Sources, Store], StreamingQuery]

pytestmark = pytest.mark.usefixtures("daylight_saving_zone")


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_stream_with_restarts(
    spark: SparkSession,
    folder: str,
    work_dir: Path,
    start_query: QueryStarter,
    feeds=CALL_FEEDS,
) -> Store:
    """Stream shuffled rows in three batches, restarting after a crash before the first publish and after the second."""
    rows_by_feed = {feed: fetch_sql_rows(f"FROM {feed}", folder) for feed in feeds}
    for feed_rows in rows_by_feed.values():
        random.Random(1).shuffle(feed_rows)

    def ingest_batch(batch_index: int) -> None:
        for feed, feed_rows in rows_by_feed.items():
            add_file(work_dir / "arrivals", feed, feed_rows[batch_index::3])
        run_query()

    def run_query() -> None:
        start_query(
            Sources(spark, str(work_dir / "arrivals")),
            Store(spark, str(work_dir / "output")),
        ).awaitTermination()

    for batch_index in (0, 1):
        with crash_in("publish", when_done=batch_index == 1):
            ingest_batch(batch_index)
        run_query()
    ingest_batch(2)
    output_store = Store(spark, str(work_dir / "output"))
    assert output_store.version == 3
    return output_store


def test_call_rating(spark, folder, tmp_path):
    star = Star(spark, folder)

    def start_query(sources: Sources, store: Store) -> StreamingQuery:
        return start_call_rating(
            union_feeds(sources.stream), Rater(store, star.contracts, star.call_rates)
        )

    fact_df = run_stream_with_restarts(spark, folder, tmp_path, start_query).read(
        FACT_TABLE
    )
    assert_matches_sql(fact_df.select(*FACT_COLUMNS), CALL_FACT, folder)


def test_monthly_bills(spark, folder, tmp_path, as_if_large):
    star = Star(spark, folder)

    def start_query(sources: Sources, store: Store) -> StreamingQuery:
        return bills.start_monthly_bills(
            union_feeds(sources.stream), Rater(store, star.contracts, star.call_rates)
        )

    bills_df = run_stream_with_restarts(spark, folder, tmp_path, start_query).read(
        bills.BILLS_TABLE
    )
    assert_matches_sql(bills_df.select(*bills.BILL_COLUMNS), sql.RUNNING_BILLS, folder)


def test_hourly_traffic(spark, folder, tmp_path):
    def start_query(sources: Sources, store: Store) -> StreamingQuery:
        return monitoring.start_hourly_traffic(union_feeds(sources.stream), store)

    hourly_traffic_df = run_stream_with_restarts(
        spark, folder, tmp_path, start_query
    ).read(monitoring.TRAFFIC_TABLE)
    assert_matches_sql(hourly_traffic_df, sql.HOURLY_TRAFFIC, folder)


def test_silence_alerts(spark, folder, tmp_path):
    def start_query(sources: Sources, store: Store) -> StreamingQuery:
        return silence.start_silence_alerts(union_feeds(sources.stream), store)

    assert_matches_sql(
        run_stream_with_restarts(spark, folder, tmp_path, start_query).read(
            silence.ALERTS_TABLE
        ),
        sql.SILENCES,
        folder,
    )


def test_running_query_splits_and_retracts_silence_alerts_on_late_events(
    spark, store, tmp_path
):
    folder = Path(write_input(tmp_path / "arrivals"))
    traffic_df = union_feeds(Sources(spark, str(folder)).stream)
    query = silence.start_silence_alerts(traffic_df, store, interval="100 milliseconds")

    def ingest_and_read_alerts(*event_times: str) -> DataFrame:
        add_file(
            folder,
            "voicemails",
            [("id", "01 2", at(event_time), 1, 5) for event_time in event_times],
        )
        query.processAllAvailable()
        return (
            Store(spark, store.root)
            .read(silence.ALERTS_TABLE)
            .select("silent_from", "resumed_at")
        )

    first = "2021-03-14 01:30"
    middle = "2021-03-28 01:30"
    last = "2021-04-11 01:30"
    try:
        assert_same_rows(ingest_and_read_alerts(first, last), [(at(first), at(last))])
        assert_same_rows(
            ingest_and_read_alerts(middle),
            [(at(first), at(middle)), (at(middle), at(last))],
        )
        assert_same_rows(
            ingest_and_read_alerts("2021-03-14 01:30:00.000001"),
            [(at(middle), at(last))],
        )
    finally:
        query.stop()


def test_resuming_output_folder_requires_same_stream_and_checkpoint(
    spark, awkward_folder, store
):
    traffic_df = union_feeds(Sources(spark, awkward_folder).stream)
    store.publish(stream="traffic", batch_id=4)
    for start_query in (silence.start_silence_alerts, monitoring.start_hourly_traffic):
        with pytest.raises(ValueError, match="only be continued"):
            start_query(traffic_df, store)


def test_contract_history(spark, folder, tmp_path, as_if_large):
    def start_query(sources: Sources, store: Store) -> StreamingQuery:
        return contract_history.start_contract_history(
            sources.stream("contract_updates"), store
        )

    history_df = run_stream_with_restarts(
        spark, folder, tmp_path, start_query, ["contract_updates"]
    ).read(contract_history.HISTORY_TABLE)
    assert_matches_sql(
        history_df.drop(contract_history.CLOSED_IN), sql.CONTRACT_HISTORY, folder
    )


def test_streaming_churn_scores_converge_to_batch_scores(
    spark, sample_folder, tmp_path
):
    star = Star(spark, sample_folder)
    customers_df = materialize(star.customers, "customers")
    cases_df = materialize(
        point_in_time_cases(
            aggregate_calendar_usage(star.fact), customers_df, DEFAULT_WINDOW
        ),
        "cases",
    )
    model = train_before(cases_df, DEFAULT_WINDOW.last_month)

    def start_query(sources: Sources, store: Store) -> StreamingQuery:
        rater = Rater(store, customers_df, star.call_rates)
        return bills.start_churn_scoring(
            union_feeds(sources.stream), rater, model, DEFAULT_WINDOW
        )

    scores_df = run_stream_with_restarts(
        spark, sample_folder, tmp_path, start_query
    ).read(bills.SCORES_TABLE)
    assert_same_rows(
        scores_df,
        model.score(cases_df.filter("total_calls > 0")).select(*scores_df.columns),
    )


def test_every_case_with_a_call_is_scored(spark, any_folder):
    scores_df = queries.stream_churn_scoring(spark, any_folder).filter(
        "churn_probability BETWEEN 0 AND 1"
    )
    expected_sql = f"SELECT phone_number, month_start, total_calls FROM ({POINT_IN_TIME_CASES}) WHERE total_calls > 0"
    assert_matches_sql(scores_df.drop("churn_probability"), expected_sql, any_folder)
