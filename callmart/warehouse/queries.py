"""Entry points for individual warehouse tables and data quality checks, each derived from an input folder.

Functions that write a table save it to shared scratch storage and return the reloaded DataFrame. To persist the
full star schema to a custom output folder, use :mod:`callmart.plans.warehouse_build`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callmart.operators.frames import materialize
from callmart.periods import DEFAULT_AS_OF
from callmart.sources.store import Store
from callmart.sources.tables import Sources
from callmart.warehouse import corrections, dimensions, pricing, quality, records
from callmart.warehouse.star import Star


def current_contracts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the current contract for each phone number, with a count of superseded contracts."""
    return dimensions.current_contracts(Sources(spark, input_folder).read("customers"))


def classify_calls(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return all raw calls with the roaming and international flags replaced by a call type."""
    return records.classify_calls(Sources(spark, input_folder).read("calls"))


def merge_call_records(spark: SparkSession, input_folder: str) -> DataFrame:
    """Write calls, voicemails and service calls to a single deduplicated table."""
    merged = Star(spark, input_folder).records.select(*records.RECORD_COLUMNS)
    return Store.scratch(spark, "records").save("call_records", merged)


def customer_dimension_build(
    spark: SparkSession, input_folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the customer dimension: current customers with age and tenure at ``as_of``, town and county."""
    return Store.scratch(spark, "customers").save(
        "customers", Star(spark, input_folder, as_of).customers
    )


def date_dimension_build(spark: SparkSession, input_folder: str) -> DataFrame:
    """Write the date dimension, with calendar attributes for each distinct call start time."""
    return Store.scratch(spark, "dates").save(
        "date_dim", Star(spark, input_folder).date_dim
    )


def primary_key_violations(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find duplicate or incomplete keys in the seven raw tables that have a primary key."""
    return quality.primary_key_violations(Sources(spark, input_folder).read)


def foreign_key_violations(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find phone numbers, plans, call types, tariffs, grades and call times missing from their dimension tables.

    Call times are checked against the persisted date dimension.
    """
    star = Star(spark, input_folder)
    orphans = quality.foreign_key_violations(
        star.fact, star.contracts, star.sources.read
    )
    return orphans.union(
        quality.find_orphan_call_times(
            star.traffic, date_dimension_build(spark, input_folder)
        )
    )


def merge_reconciliation(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return a single row reconciling source row counts with merged and duplicate row counts."""
    star = Star(spark, input_folder)
    return quality.merge_reconciliation(star.traffic, star.records)


def unpriced_records(spark: SparkSession, input_folder: str) -> DataFrame:
    """Write the records that cannot be billed, each with a reason code."""
    star = Star(spark, input_folder)
    unpriced = pricing.unpriced_records(star.traffic, star.contracts, star.call_rates)
    return Store.scratch(spark, "unpriced").save("unpriced_records", unpriced)


def contract_date_anomalies(
    spark: SparkSession, input_folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find customers with an unparseable contract end date or negative tenure."""
    return quality.contract_date_anomalies(Star(spark, input_folder, as_of).profiles)


def contract_in_force_pricing(spark: SparkSession, input_folder: str) -> DataFrame:
    """Price each record using the contract in force on the call date, flagging records outside any contract."""
    star = Star(spark, input_folder)
    return pricing.price_by_contract_in_force(
        star.traffic, star.sources.read("customers"), star.call_rates
    )


def bill_restatement(spark: SparkSession, input_folder: str) -> DataFrame:
    """Write the monthly bills changed by late-arriving and corrected calls, with the amount to charge or refund."""
    star = Star(spark, input_folder)
    contracts = materialize(star.contracts.select("phone_number", "plan_id"), "plans")
    deliveries = materialize(
        corrections.latest_deliveries(star.sources.read("late_calls")), "deliveries"
    )
    affected_traffic, _ = corrections.split_by_delivered_ids(star.traffic, deliveries)
    changes = corrections.bill_changes(
        affected_traffic, deliveries, contracts, star.call_rates
    )
    billed_traffic = materialize(
        corrections.prefilter_changed_bill_rows(changes, star.traffic), "billed-traffic"
    )
    adjustments = corrections.restate_bills(
        pricing.price_traffic(billed_traffic, contracts, star.call_rates), changes
    )
    return Store.scratch(spark, "restatement").save("bill_adjustments", adjustments)
