"""Publish the full set of revenue, customer and traffic reports from a stored warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.operators.frames import materialize, union_all
from callmart.periods import DEFAULT_WINDOW, ObservationWindow
from callmart.reports import attrition, bills, customers, revenue, traffic
from callmart.reports.usage import DAY_GRAIN, PHONE_GRAIN, build_priced_usage, summarize
from callmart.session import map_concurrently
from callmart.sources.store import Store
from callmart.warehouse import quality
from callmart.warehouse.pricing import FACT_TABLE
from callmart.warehouse.stored import day_parts_of


def publish_reports(
    spark: SparkSession,
    warehouse_folder: str,
    output_folder: str,
    window: ObservationWindow = DEFAULT_WINDOW,
) -> Store:
    """Write each report to its own folder, then atomically replace the previous report pack.

    All reports read the same warehouse snapshot, whose tables are also registered as views for ``spark.sql``.
    Sorted reports keep their order when their files are read in filename order.
    """
    warehouse = Store(spark, warehouse_folder)
    report_store = Store(spark, output_folder)
    warehouse.register_views()
    builders = _report_builders(warehouse, window)
    outputs = map_concurrently(
        spark, lambda name: report_store.write(name, builders[name]()), builders
    )
    report_store.publish(
        *outputs, reports=list(builders), warehouse_version=warehouse.version
    )
    return report_store


def pack_summary(report_store: Store) -> DataFrame:
    """Return the row count of each published report."""
    return union_all(
        report_store.read(name).agg(
            F.lit(name).alias("report_name"), F.count("*").alias("row_count")
        )
        for name in report_store.notes["reports"]
    )


def _report_builders(
    warehouse: Store, window: ObservationWindow
) -> dict[str, Callable[[], DataFrame]]:
    """Map report names to builders. Call reports share two aggregates; only itemized bills need a finer grain."""
    usage = build_priced_usage(warehouse.read(FACT_TABLE), day_parts_of(warehouse))
    by_day, by_phone = map_concurrently(
        warehouse.spark,
        lambda grain: materialize(summarize(usage, grain), "usage"),
        [DAY_GRAIN, PHONE_GRAIN],
    )
    customer_dim, plans, rate_types, grades = map(
        warehouse.read, ["customers", "contract_plans", "rate_types", "nrs_descriptor"]
    )
    return {
        "revenue_totals": lambda: revenue.revenue_totals(by_phone),
        "revenue_by_quarter": lambda: revenue.revenue_by_quarter(by_day),
        "revenue_by_month": lambda: revenue.revenue_by_month(by_day),
        "customer_revenue_rank": lambda: revenue.customer_revenue_rank(by_phone),
        "customer_revenue_rank_by_month": lambda: revenue.customer_revenue_rank_by_month(
            by_phone
        ),
        "average_cost_by_customer": lambda: revenue.average_cost_by_customer(by_phone),
        "monthly_bills": lambda: bills.monthly_bills(by_phone),
        "itemized_bills": lambda: bills.itemized_bills(usage),
        "revenue_by_plan": lambda: revenue.revenue_by_plan(by_day, plans),
        "revenue_by_plan_and_call_type": lambda: revenue.revenue_by_plan_and_call_type(
            by_day, plans, rate_types
        ),
        "average_cost_by_call_type": lambda: revenue.average_cost_by_call_type(
            by_day, rate_types
        ),
        "customer_base_summary": lambda: customers.customer_base_summary(customer_dim),
        "age_distribution": lambda: customers.customers_by(customer_dim, "age"),
        "customers_by_grade": lambda: customers.customers_by_grade(
            customer_dim, grades
        ),
        "customers_by_county": lambda: customers.customers_by(customer_dim, "county"),
        "customers_by_location": lambda: customers.customers_by(
            customer_dim, "location"
        ),
        "customers_by_tenure": lambda: customers.customers_by_tenure(customer_dim),
        "contract_date_anomalies": lambda: quality.contract_date_anomalies(
            customer_dim
        ),
        "inactive_customers": lambda: customers.inactive_customers(
            customer_dim, by_phone
        ),
        "cancellations_by_end_date": lambda: attrition.cancellations_by_end_date(
            customer_dim
        ),
        "monthly_churn_rate": lambda: attrition.monthly_churn_rate(
            customer_dim, window
        ),
        "call_period_coverage": lambda: traffic.call_period_coverage(by_day),
        "calls_by_customer": lambda: traffic.calls_by_customer(by_phone),
        "calls_by_customer_month": lambda: traffic.calls_by_customer_month(by_phone),
        "calls_by_time_of_day": lambda: traffic.calls_by_time_of_day(by_day),
        "calls_by_weekday": lambda: traffic.calls_by_weekday(by_day),
        "calls_by_day": lambda: traffic.calls_by_day(by_day),
        "calls_by_month": lambda: traffic.calls_by_month(by_day),
        "last_call_by_customer": lambda: traffic.last_call_by_customer(by_phone),
    }
