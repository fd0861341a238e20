"""Customer profile reports. Each phone number counts once, with its current contract, even if that has ended."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.functions import dates, money
from callmart.operators.joins import broadcast_if_small


def customer_base_summary(customers: DataFrame) -> DataFrame:
    """Return a single row with the customer count, average age, and average and minimum tenure."""
    tenure = F.col("years_under_contract")
    return customers.agg(
        F.count("*").alias("customer_count"),
        money.ratio(F.sum("age"), F.count("age"), dates.YEARS_TYPE).alias(
            "average_age"
        ),
        money.ratio(F.sum(tenure), F.count(tenure), dates.YEARS_TYPE).alias(
            "average_tenure"
        ),
        F.min(tenure).alias("minimum_tenure"),
    )


def customers_by(customers: DataFrame, group_col: str) -> DataFrame:
    """Count customers per value of ``group_col``, including null, highest count first."""
    return _count_customers(customers, group_col).orderBy(
        F.desc("customer_count"), group_col
    )


def customers_by_grade(customers: DataFrame, nrs_descriptor: DataFrame) -> DataFrame:
    """Count customers per social grade in ``nrs_descriptor``, with its label and description, highest count first."""
    return (
        _count_customers(customers, "nrs")
        .join(broadcast_if_small(nrs_descriptor), "nrs")
        .select("nrs", "nrs_label", "nrs_description", "customer_count")
        .orderBy(F.desc("customer_count"), "nrs")
    )


def customers_by_tenure(customers: DataFrame) -> DataFrame:
    """Return each customer's phone number and tenure, sorted by tenure descending."""
    tenures = customers.select("phone_number", "years_under_contract")
    return tenures.orderBy(F.desc("years_under_contract"), "phone_number")


def customers_with_tenure(customers: DataFrame, years: Decimal | Column) -> DataFrame:
    """Return the full customer records whose tenure equals ``years``, for investigating suspicious values."""
    return customers.filter(F.col("years_under_contract") == years)


def customers_with_shortest_tenure(customers: DataFrame) -> DataFrame:
    """Return the full customer records with the minimum tenure, where input errors tend to show up first."""
    return customers_with_tenure(
        customers, customers.agg(F.min("years_under_contract")).scalar()
    )


def inactive_customers(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Return the phone numbers of customers with no calls of any type, in ascending order."""
    callers = usage.select("phone_number").distinct()
    return (
        customers.select("phone_number")
        .join(callers, "phone_number", "left_anti")
        .orderBy("phone_number")
    )


def _count_customers(customers: DataFrame, group_col: str) -> DataFrame:
    return customers.groupBy(group_col).agg(F.count("*").alias("customer_count"))
