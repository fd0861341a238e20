"""Attrition reports: churn rates, churn by segment and revenue lost to churn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.functions import dates, money
from callmart.operators.frames import small_frame
from callmart.periods import ObservationWindow
from callmart.reports.usage import month_start, revenue, filter_by_call_time
from callmart.warehouse.lifecycle import active_months, churns_in

# Maps each customer segmentation dimension to its source column.
SEGMENT_KINDS = {"plan": "plan_id", "grade": "nrs", "county": "county"}


def cancellations_by_end_date(customers: DataFrame) -> DataFrame:
    """Count cancellations per raw end date, highest count first. Open contracts form one row with a count of 0."""
    raw_end_dates = customers.select(
        F.nullif("contract_end_date", F.lit("")).alias("contract_end_date")
    )
    counts = raw_end_dates.groupBy("contract_end_date").agg(
        F.count("contract_end_date").alias("cancellations")
    )
    return counts.orderBy(F.desc("cancellations"), "contract_end_date")


def monthly_churn_rate(customers: DataFrame, window: ObservationWindow) -> DataFrame:
    """Return the percentage of active customers who churn in each month of the observation window."""
    counts = (
        active_months(customers, window)
        .groupBy("month_start")
        .agg(*_churn_counts("active_customers"))
    )
    zero_counts = small_frame(
        customers.sparkSession,
        [(month, 0, 0) for month in window.months],
        counts.schema.toDDL(),
    )
    filled_counts = (
        counts.union(zero_counts).groupBy("month_start").sum().toDF(*counts.columns)
    )
    return _with_churn_pct(filled_counts, "active_customers").orderBy("month_start")


def churn_rate_by_segment(customers: DataFrame, window: ObservationWindow) -> DataFrame:
    """Return the monthly churn rate for each plan, social grade and county with active customers."""
    segments = [
        F.struct(
            F.lit(kind).alias("segment_kind"),
            F.col(column).cast("string").alias("segment"),
        )
        for kind, column in SEGMENT_KINDS.items()
    ]
    counts = (
        active_months(customers, window)
        .select("month_start", "churned", F.inline(F.array(*segments)))
        .groupBy("month_start", "segment_kind", "segment")
        .agg(*_churn_counts("active_customers"))
    )
    return _with_churn_pct(counts, "active_customers")


def service_calls_and_churn(
    customers: DataFrame, customer_service: DataFrame, window: ObservationWindow
) -> DataFrame:
    """Return the churn rate of customer-months, grouped by their number of distinct service calls."""
    month = dates.month_start(F.col("call_time")).alias("month_start")
    contacts = customer_service.groupBy("phone_number", month).agg(
        F.count_distinct("connection_id").alias("contacts")
    )
    counts = (
        active_months(customers, window)
        .join(contacts, ["phone_number", "month_start"], "left")
        .groupBy(F.coalesce("contacts", F.lit(0)).alias("service_calls"))
        .agg(*_churn_counts("customer_months"))
    )
    return _with_churn_pct(counts, "customer_months").orderBy("service_calls")


def revenue_lost_to_churn(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue per calendar month and plan, with the portion from customers who churned that month."""
    bills = (
        filter_by_call_time(usage)
        .groupBy("phone_number", month_start(), "plan_id")
        .agg(revenue())
        .dropna(subset="revenue")
    )
    is_churner = churns_in(F.col("month_start"))
    return (
        bills.join(customers.select("phone_number", "end_date"), "phone_number")
        .groupBy("month_start", "plan_id")
        .agg(
            revenue(),
            money.coalesce_zero(
                money.total(F.when(is_churner, F.col("revenue")))
            ).alias("leaver_revenue"),
            F.count_if(is_churner).alias("paying_leavers"),
        )
    )


def contract_survival_curve(
    customers: DataFrame, window: ObservationWindow
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of customers retained beyond each month of tenure.

    A customer is at risk only during observed months, so contracts that began before the observation window
    do not bias the curve. The cumulative product runs over one row per tenure month, regardless of customer count.
    """
    tenure = dates.calendar_months_between(
        F.col("contract_start_date"), F.col("month_start")
    )
    counts = (
        active_months(customers, window)
        .groupBy(tenure.alias("tenure_months"))
        .agg(*_churn_counts("at_risk"))
    )
    retention_rate = 1 - F.col("leavers") / F.col("at_risk")
    return counts.withColumn(
        "survival", F.product(retention_rate).over(Window.orderBy("tenure_months"))
    )


def _churn_counts(total_col: str) -> list[Column]:
    return [F.count("*").alias(total_col), F.sum("churned").alias("leavers")]


def _with_churn_pct(counts: DataFrame, total_col: str) -> DataFrame:
    return counts.withColumn(
        "churn_pct", money.percentage(F.col("leavers"), F.col(total_col))
    )
