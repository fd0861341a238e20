"""Revenue assurance: detect duplicate charges and billable calls that were never billed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.functions import money
from callmart.operators.frames import materialize
from callmart.operators.joins import lookup
from callmart.warehouse.pricing import price_traffic


def double_billed_connections(fact: DataFrame) -> DataFrame:
    """Find connections charged to the same phone more than once because the exchange sent conflicting records.

    The correct record is unknown, so ``overcharge`` is a lower bound: the total billed minus the highest charge.
    """
    duplicate_charges = (
        fact.filter(F.col("total_cost") > 0)
        .groupBy("phone_number", "connection_id")
        .agg(
            F.count("*").alias("charges"),
            money.total("total_cost").alias("billed"),
            F.max("total_cost").alias("top"),
        )
        .filter(F.col("charges") > 1)
    )
    return duplicate_charges.withColumn(
        "overcharge", (F.col("billed") - F.col("top")).cast(money.MONEY_TYPE)
    ).drop("top")


def recoverable_revenue(
    traffic: DataFrame, customers: DataFrame, call_rates: DataFrame
) -> DataFrame:
    """Return the recoverable revenue for each misformatted phone number that matches exactly one customer.

    A number is misformatted if it matches a customer only after stripping non-digits and leading zeros. Normalized
    numbers shared by multiple customers are ambiguous and are not matched.
    """
    customer_lookup = (
        customers.groupBy(_normalize_phone_number())
        .agg(
            F.count("*").alias("owners"),
            F.min("phone_number").alias("customer_phone"),
            F.min("plan_id").alias("plan_id"),
        )
        .filter((F.col("owners") == 1) & (F.col("digits") != ""))
    )
    unmatched = (
        traffic.select("phone_number")
        .distinct()
        .join(customers, "phone_number", "left_anti")
    )
    matches = materialize(
        unmatched.withColumn("digits", _normalize_phone_number()).join(
            customer_lookup, "digits"
        ),
        "miswritten-numbers",
    )
    matched_calls = materialize(
        lookup(traffic, matches.select("phone_number"), ["phone_number"], "left_semi"),
        "miswritten",
    )
    return (
        price_traffic(matched_calls, matches, call_rates)
        .groupBy("phone_number")
        .agg(
            F.count("*").alias("record_count"),
            money.total("total_cost").alias("recoverable"),
        )
        .join(matches, "phone_number")
        .select(
            F.col("phone_number").alias("written_as"),
            "customer_phone",
            "record_count",
            "recoverable",
        )
    )


def _normalize_phone_number() -> Column:
    return F.ltrim(F.regexp_replace("phone_number", "[^0-9]", ""), F.lit("0")).alias(
        "digits"
    )
