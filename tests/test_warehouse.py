"""Test pricing and customer rules against hand-computed values, and check the underlying physical plans."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callmart.churn.cases import build_case_table, repeated_case_ids
from callmart.periods import DEFAULT_WINDOW
from callmart.warehouse import queries
from callmart.warehouse.pricing import price_traffic
from callmart.warehouse.quality import merge_reconciliation, find_orphan_call_times
from callmart.warehouse.records import classify_calls
from callmart.warehouse.star import Star
from tests import awkward
from tests.awkward import on
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def star(spark, awkward_folder) -> Star:
    return Star(spark, awkward_folder)


def test_call_types_and_costs(star):
    expected = {
        "c1": (2, "0.08"),  # the last second before peak time
        "c4": (2, "0.03"),  # 17:00 is off-peak again
        "c5": (3, "0.39"),
        "c6": (4, "0.19"),  # roaming takes precedence, and 18.5 cents round up
        "c7": (1, "0.19"),  # a night call with a null flag is classified as peak
        "c8": (4, "0.00"),  # there is no minimum charge
        "c9": (
            1,
            "-0.02",
        ),  # flags require an exact match, and -1.5 cents round away from zero
        "c10": (1, "3221225.47"),
        "v1": (5, "0.01"),
    }
    actual_df = star.fact.filter(F.col("connection_id").isin(*expected)).select(
        "connection_id", "call_type", "total_cost"
    )
    assert_same_rows(
        actual_df,
        [
            (conn_id, call_type, Decimal(cost))
            for conn_id, (call_type, cost) in expected.items()
        ],
    )


def test_duplicate_tariffs_do_not_duplicate_fact_rows(star):
    assert_same_rows(
        price_traffic(
            star.traffic, star.contracts, star.call_rates.union(star.call_rates)
        ),
        star.fact,
    )


def test_conflicting_tariff_prices_raise_error(star):
    conflicting_rate_df = star.call_rates.filter(
        "call_type_id = 3 AND plan_id = 2"
    ).withColumn("cost_per_minute", F.lit(Decimal(9)))
    with pytest.raises(
        Exception, match="Plan 2 has more than one price for call type 3"
    ):
        price_traffic(
            star.traffic, star.contracts, star.call_rates.union(conflicting_rate_df)
        ).collect()


def test_peak_hours_are_configurable(star):
    classified_df = classify_calls(
        star.sources.read("calls").filter("connection_id IN ('c1', 'c3')"),
        peak_hours=(8, 16),
    )
    assert_same_rows(
        classified_df.select("connection_id", "call_type"), [("c1", 1), ("c3", 2)]
    )


def test_merged_record_tracks_row_count_per_feed(star):
    counts_df = star.records.filter("connection_id = 'v1'").select(
        "calls_rows", "voicemail_rows", "service_rows"
    )
    assert collect_rows(counts_df) == [(0, 2, 1)]


def test_unpriced_records_report_each_reason(spark, awkward_folder):
    reasons = dict(
        collect_rows(
            queries.unpriced_records(spark, awkward_folder).select(
                "connection_id", "reason"
            )
        )
    )
    assert [
        reasons[conn_id] for conn_id in ("c11", "c12", "c13", "v2", "c15", "c16")
    ] == [
        "no_phone",
        "unknown_phone",
        "no_plan",
        "no_call_type",
        "no_tariff",
        "no_duration",
    ]


def test_customer_dimension_uses_as_of_date(spark, awkward_folder):
    customers_df = queries.customer_dimension_build(
        spark, awkward_folder, as_of=on("2022-10-31")
    )
    actual = {
        row.phone_number: (row.age, str(row.years_under_contract), row.county)
        for row in customers_df.collect()
    }
    assert actual[awkward.REUSED_PHONE] == (42, "1.75", "Eastshire")
    assert actual[awkward.CHURNED_PHONE] == (41, "1.08", "O'Shire")
    assert actual[awkward.BACKDATED_PHONE] == (22, "-0.24", "Highshire")
    assert actual[awkward.NO_AREA_PHONE] == (-68, "2.50", None)
    assert actual[awkward.NO_PLAN_PHONE] == (None, "3.67", None)


def test_date_dimension_gap_is_reported(star):
    incomplete_dates_df = star.date_dim.filter("month_num <> 11")
    assert collect_rows(find_orphan_call_times(star.records, incomplete_dates_df)) == [
        ("fact_date", "2020-11-30 12:00:00", 1)
    ]


def test_reconciliation_detects_missing_record(star):
    counts = merge_reconciliation(
        star.traffic, star.records.filter("connection_id <> 'c1'")
    ).first()
    assert (
        counts.source_rows
        - counts.merged_rows
        - counts.repeats_within
        - counts.repeats_across
        == 1
    )


def test_duplicate_case_ids_are_reported(star):
    assert collect_rows(
        repeated_case_ids(build_case_table(star.fact, star.customers, DEFAULT_WINDOW))
    ) == [("01 511", 2)]


def test_fact_plan_uses_hash_joins_and_no_python_udfs(
    spark, sample_folder, as_if_large
):
    plan = get_physical_plan(Star(spark, sample_folder).fact)
    assert "BroadcastHashJoin [plan_id" in plan
    assert not [
        operator
        for operator in ("Python", "Cartesian", "NestedLoop", "SortMergeJoin")
        if operator in plan
    ]


def test_hot_key_does_not_skew_fact_partitions(spark, large_folder, as_if_large):
    switchboard_count = F.count_if(F.col("phone_number") == "03 00000 1000")
    counts_df = (
        Star(spark, large_folder)
        .fact.groupBy(F.spark_partition_id())
        .agg(switchboard_count)
    )
    counts_per_partition = [count for _, count in collect_rows(counts_df)]
    assert max(counts_per_partition) < 0.15 * sum(counts_per_partition)
