"""Call record pricing based on the caller's plan and tariff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.functions import dates, money
from callmart.operators.joins import as_of_lookup, broadcast_if_small, lookup
from callmart.warehouse.dimensions import end_date
from callmart.warehouse.records import RECORD_COLUMNS, merge_records

FACT_TABLE = "call_fact"
FACT_COLUMNS = [*RECORD_COLUMNS, "plan_id", "cost_per_minute", "total_cost"]

# The stored fact table is partitioned by the first day of each call's month.
CALL_MONTH = "call_month"


def call_month() -> Column:
    """Return the fact table's partition column, which is null for records without a ``call_time``."""
    return dates.month_start(F.col("call_time")).alias(CALL_MONTH)


def prepare_tariffs(call_rates: DataFrame) -> DataFrame:
    """Build the tariff lookup table: ``plan_id, call_type, cost_per_minute, cents_per_minute``.

    Rows are deduplicated by plan and call type to prevent join fan-out. Conflicting prices fail the job.
    """
    error_message = F.format_string(
        "Plan %d has more than one price for call type %d.", "plan_id", "call_type"
    )
    prices = (
        call_rates.groupBy("plan_id", F.col("call_type_id").alias("call_type"))
        .agg(
            F.min("cost_per_minute").alias("cost_per_minute"),
            F.max("cost_per_minute").alias("highest"),
        )
        .filter(
            F.assert_true(
                F.col("cost_per_minute").eqNullSafe(F.col("highest")), error_message
            ).isNull()
        )
        .drop("highest")
    )
    return broadcast_if_small(
        prices.withColumn("cents_per_minute", money.to_cents(F.col("cost_per_minute")))
    )


def apply_tariff(records: DataFrame, call_rates: DataFrame) -> DataFrame:
    """Add ``cost_per_minute`` and ``total_cost`` to records with a ``plan_id``. Both are null if no tariff matches."""
    cost = money.call_cost(F.col("duration"), F.col("cents_per_minute"))
    priced = records.join(prepare_tariffs(call_rates), ["plan_id", "call_type"], "left")
    return priced.select(*records.columns, "cost_per_minute", cost.alias("total_cost"))


def deduplicate_and_join_callers(traffic: DataFrame, callers: DataFrame) -> DataFrame:
    """Deduplicate ``traffic`` and left join it to ``callers``, which has one row per phone.

    The deduplication and the join share a single shuffle. Unmatched phones get null caller columns.
    """
    joined = lookup(traffic, callers, ["phone_number"], merge=merge_records)
    return joined.select(
        *RECORD_COLUMNS,
        *(name for name in joined.columns if name not in RECORD_COLUMNS)
    )


def price_traffic(
    traffic: DataFrame, customers: DataFrame, call_rates: DataFrame
) -> DataFrame:
    """Build the fact rows: deduplicated records with the caller's current ``plan_id``, rate and total cost."""
    return apply_tariff(
        deduplicate_and_join_callers(
            traffic, customers.select("phone_number", "plan_id")
        ),
        call_rates,
    )


def price_by_contract_in_force(
    traffic: DataFrame, contracts: DataFrame, call_rates: DataFrame
) -> DataFrame:
    """Price each record using the phone's contract as of the call date, even if it was later superseded.

    ``status`` is no_contract if none had started, after_end if it had already ended, and otherwise in_force.
    """
    call_date = F.col("call_time").cast("date")
    versions = contracts.select(
        "phone_number", "contract_start_date", "plan_id", end_date()
    ).distinct()
    matched = as_of_lookup(
        traffic,
        versions,
        "phone_number",
        call_date,
        "contract_start_date",
        merge=merge_records,
    )
    status = (
        F.when(F.col("contract_start_date").isNull(), "no_contract")
        .when(F.col("end_date") <= call_date, "after_end")
        .otherwise("in_force")
    )
    return apply_tariff(matched, call_rates).select(
        *RECORD_COLUMNS,
        "contract_start_date",
        "plan_id",
        status.alias("status"),
        "total_cost"
    )


def unpriced_records(
    traffic: DataFrame, customers: DataFrame, call_rates: DataFrame
) -> DataFrame:
    """Return the records that :func:`price_traffic` cannot price, each with the first applicable ``reason``."""
    plans = customers.select("phone_number", "plan_id", F.lit(True).alias("customer"))
    priced = apply_tariff(deduplicate_and_join_callers(traffic, plans), call_rates)
    reason = (
        F.when(F.col("phone_number").isNull(), "no_phone")
        .when(F.col("customer").isNull(), "unknown_phone")
        .when(F.col("plan_id").isNull(), "no_plan")
        .when(F.col("call_type").isNull(), "no_call_type")
        .when(F.col("cost_per_minute").isNull(), "no_tariff")
        .when(F.col("duration").isNull(), "no_duration")
    )
    return priced.select(*RECORD_COLUMNS, "plan_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
