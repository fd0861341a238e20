"""Tests for parameterized reports and the error bounds of approximate aggregations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from callmart.periods import ObservationWindow
from callmart.reports import queries
from callmart.reports.customers import customers_with_tenure
from callmart.reports.estimates import approx_active_callers
from callmart.reports.sql import CUSTOMER_REVENUE_RANK
from callmart.warehouse.sql import WITH_STAR
from callmart.warehouse.star import Star
from tests.awkward import BACKDATED_PHONE, CHURNED_PHONE, at, on
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def test_filters_customers_by_tenure(spark, awkward_folder):
    customers_df = customers_with_tenure(
        Star(spark, awkward_folder).customers, Decimal("-0.24")
    )
    assert [row.phone_number for row in customers_df.collect()] == [BACKDATED_PHONE]


def test_monthly_churn_rate_with_custom_window(spark, awkward_folder):
    rates_df = queries.monthly_churn_rate(
        spark, awkward_folder, ObservationWindow.parse("2018-07..2018-08")
    )
    assert collect_rows(rates_df) == [
        (on("2018-07-01"), 0, 0, None),
        (on("2018-08-01"), 2, 0, Decimal("0.00")),
    ]


def test_caller_estimates_are_within_five_percent(spark, any_folder):
    callers = defaultdict(set)
    for phone, day in fetch_sql_rows(
        f"{WITH_STAR} SELECT phone_number, call_time::DATE FROM traffic", any_folder
    ):
        if phone is not None and day is not None:
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                callers[period].add(phone)

    estimates = {
        (grain, start): n
        for grain, start, n in collect_rows(
            queries.approx_active_callers(spark, any_folder)
        )
    }
    assert estimates == {
        period: pytest.approx(len(phones), rel=0.05)
        for period, phones in callers.items()
    }


def test_high_cardinality_caller_estimates_ignore_order_and_duplicates(spark):
    num_callers = 50_000
    traffic_df = spark.range(num_callers).selectExpr(
        "string(id) AS phone_number",
        "timestamp_ntz'2021-01-01' + id % 31 * INTERVAL 1 DAY AS call_time",
    )
    estimates_df = approx_active_callers(traffic_df)
    assert estimates_df.filter("grain = 'all'").first().callers == pytest.approx(
        num_callers, rel=0.05
    )
    assert_same_rows(
        approx_active_callers(traffic_df.union(traffic_df).repartition(5)), estimates_df
    )


def test_cost_quantiles_are_within_rank_error_bound(spark, any_folder):
    costs_sql = f"{WITH_STAR} SELECT call_type, list(total_cost) FROM fact WHERE total_cost IS NOT NULL GROUP BY 1"
    costs = {
        call_type: sorted(values)
        for call_type, values in fetch_sql_rows(costs_sql, any_folder)
    }

    actual = collect_rows(queries.approx_cost_quantiles(spark, any_folder))
    assert sorted(row[:2] for row in actual) == [
        (call_type, p) for call_type in sorted(costs) for p in (50, 90, 99)
    ]
    for call_type, percentile, count, cost in actual:
        assert count == len(costs[call_type]) and cost in costs[call_type]
        assert (
            bisect_left(costs[call_type], cost)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect_right(costs[call_type], cost)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_revenue_percentiles_are_monotonic_and_within_two_points(spark, any_folder):
    revenue_by_phone = {
        phone: revenue
        for phone, revenue, _ in fetch_sql_rows(CUSTOMER_REVENUE_RANK, any_folder)
    }
    revenues = sorted(revenue_by_phone.values())

    actual = collect_rows(
        queries.approx_revenue_percentile(spark, any_folder).orderBy("revenue")
    )
    assert sorted(row[:2] for row in actual) == sorted(revenue_by_phone.items())
    assert [row[2] for row in actual] == sorted(row[2] for row in actual)
    for _, revenue, percentile in actual:
        lower, upper = (
            100 * search(revenues, revenue) / len(revenues)
            for search in (bisect_left, bisect_right)
        )
        assert max(1, lower - 2) <= percentile <= min(100, upper + 2)


def test_approx_heavy_callers_match_exact_heavy_hitters(spark, any_folder):
    phones = fetch_sql_rows(
        f"{WITH_STAR} SELECT phone_number FROM traffic WHERE phone_number IS NOT NULL",
        any_folder,
    )
    expected = [
        (phone, count, len(phones))
        for (phone,), count in Counter(phones).items()
        if count > 0.005 * len(phones)
    ]
    assert sorted(
        collect_rows(queries.approx_heavy_callers(spark, any_folder))
    ) == sorted(expected)
