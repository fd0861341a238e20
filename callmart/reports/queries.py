"""Standalone report queries that read directly from an input folder.

To run all reports against a persisted warehouse, which prices the calls only once, use
:mod:`callmart.plans.report_pack`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callmart.periods import DEFAULT_AS_OF, DEFAULT_WINDOW, ObservationWindow
from callmart.reports import assurance, attrition, customers, estimates
from callmart.reports.usage import build_priced_usage, build_usage
from callmart.warehouse.star import Star


def double_billed_connections(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return connections billed more than once to the same phone number, with the minimum overcharge."""
    return assurance.double_billed_connections(Star(spark, input_folder).fact)


def recoverable_revenue(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return malformed phone numbers that match exactly one customer, with their unbilled revenue."""
    star = Star(spark, input_folder)
    return assurance.recoverable_revenue(star.traffic, star.contracts, star.call_rates)


def customer_base_summary(
    spark: SparkSession, input_folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the customer count, average age, and average and minimum tenure."""
    return customers.customer_base_summary(Star(spark, input_folder, as_of).profiles)


def age_distribution(
    spark: SparkSession, input_folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count customers by age, ordered by descending count."""
    return customers.customers_by(Star(spark, input_folder, as_of).profiles, "age")


def customers_by_grade(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count customers by social grade, ordered by descending count."""
    star = Star(spark, input_folder)
    return customers.customers_by_grade(
        star.contracts, star.sources.read("nrs_descriptor")
    )


def customers_by_county(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count customers by county, ordered by descending count."""
    return customers.customers_by(Star(spark, input_folder).customers, "county")


def customers_by_location(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count customers by town, ordered by descending count."""
    return customers.customers_by(Star(spark, input_folder).customers, "location")


def customers_by_tenure(
    spark: SparkSession, input_folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all customers, ordered by descending tenure."""
    return customers.customers_by_tenure(Star(spark, input_folder, as_of).profiles)


def customers_with_shortest_tenure(
    spark: SparkSession, input_folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the full records of all customers tied for the shortest tenure."""
    return customers.customers_with_shortest_tenure(
        Star(spark, input_folder, as_of).customers
    )


def inactive_customers(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return customers who made no calls of any type."""
    star = Star(spark, input_folder)
    return customers.inactive_customers(star.contracts, star.traffic)


def cancellations_by_end_date(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count cancellations by contract end date, ordered by descending count."""
    return attrition.cancellations_by_end_date(Star(spark, input_folder).contracts)


def monthly_churn_rate(
    spark: SparkSession, input_folder: str, window: ObservationWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the percentage of active customers who churn each month."""
    return attrition.monthly_churn_rate(Star(spark, input_folder).profiles, window)


def churn_rate_by_segment(
    spark: SparkSession, input_folder: str, window: ObservationWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the monthly churn rate by plan, by social grade and by county."""
    return attrition.churn_rate_by_segment(Star(spark, input_folder).customers, window)


def service_calls_and_churn(
    spark: SparkSession, input_folder: str, window: ObservationWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the churn rate by number of customer service calls in the month."""
    star = Star(spark, input_folder)
    return attrition.service_calls_and_churn(
        star.profiles, star.sources.read("customer_service"), window
    )


def revenue_lost_to_churn(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the revenue from churning customers by month and plan."""
    star = Star(spark, input_folder)
    return attrition.revenue_lost_to_churn(build_priced_usage(star.fact), star.profiles)


def contract_survival_curve(
    spark: SparkSession, input_folder: str, window: ObservationWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the share of customers still under contract after each month of tenure."""
    return attrition.contract_survival_curve(Star(spark, input_folder).profiles, window)


def approx_active_callers(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate the number of distinct callers per day, per month and overall."""
    return estimates.approx_active_callers(Star(spark, input_folder).traffic)


def approx_cost_quantiles(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of cost by call type."""
    return estimates.approx_cost_quantiles(Star(spark, input_folder).fact)


def approx_revenue_percentile(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate the revenue percentile of each paying customer."""
    return estimates.approx_revenue_percentile(
        build_priced_usage(Star(spark, input_folder).fact)
    )


def approx_heavy_callers(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return phone numbers that each account for more than 0.5% of raw traffic."""
    return estimates.approx_heavy_callers(Star(spark, input_folder).traffic)
