"""Apply late-arriving and corrected calls to call records and bills.

A delivery is an upsert into the calls feed: it replaces all of that feed's rows with its connection ID, or inserts
the call if there are none. Records that also appear in the voicemail or customer service feed are retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.functions import dates, money
from callmart.operators.frames import materialize
from callmart.operators.joins import split_by_keys
from callmart.operators.versions import latest_per_key
from callmart.warehouse.pricing import price_traffic
from callmart.warehouse.records import normalize_feed

DELIVERY_ORDER = ["delivered_at", "delivery_id"]


def latest_deliveries(late_calls: DataFrame) -> DataFrame:
    """Return the latest delivery for each connection ID."""
    return latest_per_key(late_calls, ["connection_id"], DELIVERY_ORDER)


def split_by_delivered_ids(
    df: DataFrame, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw traffic or a stored fact table into rows whose connection ID has a delivery, and all other rows.

    Only the few candidate rows are joined, and only once. The remaining rows are never shuffled.
    """
    ids = deliveries.select("connection_id", F.lit(True).alias("_is_delivered"))
    candidates, remaining = split_by_keys(df, ids, ["connection_id"])
    joined = materialize(
        candidates.join(ids, "connection_id", "left"), "candidate-records"
    )
    is_affected = F.col("_is_delivered").isNotNull()
    affected, unaffected = (
        joined.filter(condition).select(*df.columns)
        for condition in (is_affected, ~is_affected)
    )
    return affected, remaining.union(unaffected)


def corrected_traffic(affected: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the traffic that replaces the affected records."""
    in_other_feeds = affected.filter(
        F.col("voicemail_rows") + F.col("service_rows") > 0
    )
    delivered = normalize_feed(deliveries, "calls").drop("source")
    return (
        in_other_feeds.withColumn("calls_rows", F.lit(0))
        .select(*delivered.columns)
        .union(delivered)
    )


def bill_changes(
    affected: DataFrame,
    deliveries: DataFrame,
    customers: DataFrame,
    call_rates: DataFrame,
) -> DataFrame:
    """Compute the ``adjustment`` to charge or refund per phone and calendar month, omitting zero adjustments."""
    refunds = price_traffic(affected, customers, call_rates).withColumn(
        "total_cost", -F.col("total_cost")
    )
    charges = price_traffic(
        corrected_traffic(affected, deliveries), customers, call_rates
    )
    changes = _sum_by_bill(refunds.unionByName(charges), "adjustment").filter(
        F.col("adjustment") != 0
    )
    return materialize(changes, "bill-changes")


def prefilter_changed_bill_rows(changes: DataFrame, df: DataFrame) -> DataFrame:
    """Prefilter raw traffic or fact rows to a superset of the changed bills' rows, so only these are aggregated."""
    with_month = df.withColumn("month_start", dates.month_start(F.col("call_time")))
    return split_by_keys(with_month, changes, ["phone_number", "month_start"])[0].drop(
        "month_start"
    )


def restate_bills(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``billed`` (from the uncorrected fact rows), ``restated`` and ``adjustment`` for each changed bill."""
    billed = money.coalesce_zero("billed")
    restated = (billed + F.col("adjustment")).cast(money.MONEY_TYPE)
    bills = changes.join(
        _sum_by_bill(fact, "billed"), ["phone_number", "month_start"], "left"
    )
    return bills.select(
        "phone_number",
        "month_start",
        billed.alias("billed"),
        restated.alias("restated"),
        "adjustment",
    )


def _sum_by_bill(fact: DataFrame, output_col: str) -> DataFrame:
    month = dates.month_start(F.col("call_time")).alias("month_start")
    timestamped = fact.filter(F.col("call_time").isNotNull())
    return timestamped.groupBy("phone_number", month).agg(
        money.total("total_cost").alias(output_col)
    )
