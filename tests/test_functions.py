"""Tests for date, money and hash expressions, checked against plain Python and hand-computed values."""

import hashlib
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from callmart.functions import dates, money
from callmart.functions.hashing import hash_bucket
from callmart.operators.frames import small_frame
from callmart.periods import ObservationWindow
from tests.awkward import at, on
from tests.support import collect_rows


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in collect_rows(
            small_frame(spark, rows, schema).select(expression)
        )
    ]


def test_call_cost_is_exact_across_durations_and_type_limits(spark):
    seconds = [*range(-130, 700), -(2**31), 2**31 - 1]
    prices = [
        Decimal(text)
        for text in (
            "0.00",
            "0.01",
            "0.03",
            "0.09",
            "0.15",
            "0.37",
            "-0.15",
            "99999999.99",
        )
    ]
    pairs = list(product(seconds, prices))
    costs = evaluate(
        spark,
        money.call_cost(F.col("s"), money.to_cents(F.col("p"))),
        "s int, p decimal(10,2)",
        pairs,
    )
    assert costs == [
        (s * p / 60).quantize(Decimal("0.01"), ROUND_HALF_UP) for s, p in pairs
    ]


def test_ratio_rounds_only_once(spark):
    just_below_half_a_cent = (Decimal("49999.99"), 10_000_000)
    rows = [
        just_below_half_a_cent,
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("1.00"), 0),
        (None, 3),
    ]
    ratios = evaluate(
        spark,
        money.ratio(F.col("a"), F.col("n"), money.MONEY_TYPE),
        "a decimal(28,2), n bigint",
        rows,
    )
    assert ratios == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None, None]


def test_parse_date_accepts_only_strict_iso_dates(spark):
    invalid = [
        "",
        None,
        "2021-3-1",
        "2021-02-30",
        "01/03/2021",
        "2021-03-01 ",
        "2021-03-01\n",
        "2021",
        "0000-01-01",
    ]
    rows = [(text,) for text in ["2020-02-29", *invalid]]
    parsed = evaluate(spark, dates.parse_date(F.col("t")), "t string", rows)
    assert parsed == [date(2020, 2, 29)] + [None] * len(invalid)


@pytest.mark.parametrize(
    ("start", "end", "whole", "fractional"),
    [
        ("1980-10-31", "2023-10-31", 43, "43.00"),
        ("1980-11-01", "2023-10-31", 42, "43.00"),
        ("2020-02-29", "2021-02-28", 1, "1.00"),
        ("2020-01-15", "2023-10-31", 3, "3.79"),
        ("2021-04-29", "2021-02-01", -1, "-0.24"),
    ],
)
def test_years_between_dates(spark, start, end, whole, fractional):
    start_col = F.lit(on(start))
    end_col = F.lit(on(end))
    df = spark.range(1).select(
        dates.whole_years_between(start_col, end_col),
        dates.years_between(start_col, end_col),
    )
    assert collect_rows(df) == [(whole, Decimal(fractional))]


def test_months_between_timestamps_uses_wall_clock_time(spark, daylight_saving_zone):
    expected = {
        (at("2021-01-05 23:00:00"), at("2021-03-05 01:00:00")): "2.00",
        (at("2021-01-31 23:00:00"), at("2021-02-28 01:00:00")): "1.00",
        (at("2021-03-27 23:00:00"), at("2021-03-28 02:43:12")): "0.01",
        (at("2021-03-27 23:00:00"), at("2021-03-28 02:43:11.999999")): "0.00",
    }
    months = F.round(dates.months_between_timestamps(F.col("a"), F.col("b")), 2)
    actual = evaluate(spark, months, "a timestamp_ntz, b timestamp_ntz", expected)
    assert actual == [Decimal(value) for value in expected.values()]


def test_hour_start_preserves_hour_in_dst_gap(spark, daylight_saving_zone):
    actual = evaluate(
        spark,
        dates.hour_start(F.col("t")),
        "t timestamp_ntz",
        [(at("2021-03-28 01:59:59.5"),), (None,)],
    )
    assert actual == [at("2021-03-28 01:00:00"), None]


@pytest.mark.parametrize("seed", [0, 7])
def test_hash_bucket_is_reproducible_outside_spark(spark, seed):
    keys = ["", "é", *(f"k{i}" for i in range(200))]
    expected = [
        int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 100
        for key in keys
    ]
    assert (
        evaluate(
            spark,
            hash_bucket(F.col("k"), seed=seed),
            "k string",
            [(key,) for key in keys],
        )
        == expected
    )


def test_observation_window():
    assert ObservationWindow.parse("2020-11..2021-01").months == [
        on("2020-11-01"),
        on("2020-12-01"),
        on("2021-01-01"),
    ]
    with pytest.raises(ValueError, match="ends before"):
        ObservationWindow.parse("2021-02..2021-01")
    with pytest.raises(ValueError, match="first day"):
        ObservationWindow(on("2021-01-02"), on("2021-02-01"))


def test_parse_date_leniently_accepts_alternate_formats(spark):
    valid = ["2021-3-1", "2021/03/01", "1/3/2021", "01/MAR/2021", "1/mar/2021"]
    invalid = [
        "2021-02-30",
        "2021-3/1",
        "1/March/2021",
        "1/abc/2021",
        "0000-1-1",
        "21-3-1",
        "2021-3-1\n",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        dates.parse_date_leniently(F.col("t")),
        "t string",
        [(t,) for t in valid + invalid],
    )
    assert parsed == [on("2021-03-01")] * len(valid) + [None] * len(invalid)


def test_time_of_day_supports_custom_start_hours(spark):
    expected = {
        "00:00": "Night",
        "04:59": "Night",
        "05:00": "Morning",
        "21:59": "Evening",
        "22:00": "Night",
    }
    rows = [(at(f"2021-01-01 {time}"),) for time in expected]
    expr = dates.time_of_day(F.col("t"), (22, 5, 12, 17))
    assert evaluate(spark, expr, "t timestamp_ntz", rows) == [*expected.values()]
    with pytest.raises(ValueError, match="four different hours"):
        dates.time_of_day(F.col("t"), (0, 6, 6, 24))
