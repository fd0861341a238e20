"""Entry points that run each streaming job over the files currently in an input folder and return its output table.

Tables are written to shared scratch space. To run a job continuously, or to resume it later, start it with your
own store.
"""

from pyspark.sql import DataFrame, SparkSession

from callmart.churn.cases import aggregate_calendar_usage, point_in_time_cases
from callmart.churn.catalog import read_model
from callmart.operators.frames import materialize
from callmart.periods import DEFAULT_WINDOW
from callmart.plans import retention
from callmart.sources.store import Store
from callmart.sources.tables import Sources
from callmart.streaming import bills, contract_history, monitoring, silence
from callmart.streaming.rating import Rater, start_call_rating
from callmart.warehouse.pricing import FACT_COLUMNS, FACT_TABLE
from callmart.warehouse.records import union_feeds
from callmart.warehouse.star import Star


def stream_call_rating(spark: SparkSession, input_folder: str) -> DataFrame:
    """Classify, deduplicate and price the three call feeds into a stored fact table."""
    star = Star(spark, input_folder)
    store = Store.scratch(spark, "rating")
    rater = Rater(store, _materialize_customer_plans(star), star.call_rates)
    start_call_rating(union_feeds(star.sources.stream), rater).awaitTermination()
    return store.read(FACT_TABLE).select(*FACT_COLUMNS)


def stream_monthly_bills(spark: SparkSession, input_folder: str) -> DataFrame:
    """Maintain the call count, billed amount and last call time per customer and month."""
    star = Star(spark, input_folder)
    store = Store.scratch(spark, "bills")
    rater = Rater(store, _materialize_customer_plans(star), star.call_rates)
    bills.start_monthly_bills(
        union_feeds(star.sources.stream), rater
    ).awaitTermination()
    return store.read(bills.BILLS_TABLE).select(*bills.BILL_COLUMNS)


def stream_hourly_traffic(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count rows, seconds and invalid rows per raw feed and hour."""
    store = Store.scratch(spark, "traffic")
    monitoring.start_hourly_traffic(
        union_feeds(Sources(spark, input_folder).stream), store
    ).awaitTermination()
    return store.read(monitoring.TRAFFIC_TABLE)


def stream_silence_alerts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find all inactivity gaps of two weeks or more, whether closed or ongoing."""
    store = Store.scratch(spark, "silence")
    silence.start_silence_alerts(
        union_feeds(Sources(spark, input_folder).stream), store
    ).awaitTermination()
    return store.read(silence.ALERTS_TABLE)


def stream_contract_updates(spark: SparkSession, input_folder: str) -> DataFrame:
    """Maintain an SCD Type 2 contract history with a validity period for each update."""
    store = Store.scratch(spark, "history")
    updates = Sources(spark, input_folder).stream("contract_updates")
    contract_history.start_contract_history(updates, store).awaitTermination()
    return store.read(contract_history.HISTORY_TABLE).drop(contract_history.CLOSED_IN)


def stream_churn_scoring(spark: SparkSession, input_folder: str) -> DataFrame:
    """Publish a model trained on the earlier months, then update each customer's churn score as calls arrive."""
    star = Star(spark, input_folder)
    store = Store.scratch(spark, "scoring")
    customers = materialize(star.customers, "customers")
    cases = point_in_time_cases(
        aggregate_calendar_usage(star.fact), customers, DEFAULT_WINDOW
    )
    training_cases = materialize(
        retention.cases_before(cases, DEFAULT_WINDOW.last_month), "cases"
    )
    retention.publish_retention_model(training_cases, store, DEFAULT_WINDOW.last_month)

    rater = Rater(store, customers, star.call_rates)
    model = read_model(store, store[retention.RETENTION_MODEL])
    bills.start_churn_scoring(
        union_feeds(star.sources.stream), rater, model, DEFAULT_WINDOW
    ).awaitTermination()
    return store.read(bills.SCORES_TABLE)


def _materialize_customer_plans(star: Star) -> DataFrame:
    return materialize(star.contracts.select("phone_number", "plan_id"), "plans")
