"""Tests that compare reports on three synthetic customers with hand-calculated expected values."""

from decimal import Decimal

import pytest

from callmart.churn.cases import build_case_table
from callmart.periods import DEFAULT_WINDOW
from callmart.warehouse.star import Star
from tests.awkward import at, on
from tests.support import write_input

STAYER, LEAVER, NEWCOMER = "01 1", "01 2", "01 3"
DECEMBER = on("2020-12-01")
JANUARY = on("2021-01-01")
FEBRUARY = on("2021-02-01")

TABLES = {
    # Per-minute rates: plan 1 is 0.10 peak and 0.50 roaming, plan 2 is 0.20 for both, plan 3 has no roaming rate.
    "call_rates": [
        (call_type, plan, Decimal(rate))
        for call_type, plan, rate in [
            (1, 1, ".1"),
            (3, 1, ".5"),
            (1, 2, ".2"),
            (3, 2, ".2"),
            (1, 3, ".05"),
        ]
    ],
    "customers": [
        (STAYER, None, 1, "A", on("2020-12-01"), None),
        (LEAVER, None, 2, "A", on("2020-11-15"), "2021-02-01"),
        (NEWCOMER, None, 2, "A", on("2021-01-01"), "2022-02-01"),
    ],
    "calls": [
        ("a", STAYER, at("2021-01-04 10:00"), 60, "FALSE", "FALSE"),
        ("b", STAYER, at("2021-01-05 10:00"), 120, "TRUE", "FALSE"),
        ("c", STAYER, at("2021-02-01 10:00"), 60, "FALSE", "FALSE"),
        ("d", LEAVER, at("2021-01-06 10:00"), 60, "FALSE", "FALSE"),
        ("d", LEAVER, at("2021-01-06 10:00"), 180, "FALSE", "FALSE"),
        ("e", NEWCOMER, at("2021-01-07 10:00"), 300, "TRUE", "FALSE"),
        ("f", "011", at("2021-02-02 10:00"), 600, "FALSE", "FALSE"),
    ],
    "customer_service": [("g", STAYER, at("2021-01-08 10:00"), 60, 6)],
    "late_calls": [
        (1, at("2021-04-30"), "b", STAYER, at("2021-02-05 10:00"), 60, "TRUE", "FALSE"),
        (
            2,
            at("2021-04-30"),
            "e",
            NEWCOMER,
            at("2021-01-07 10:00"),
            300,
            "FALSE",
            "FALSE",
        ),
        (
            3,
            at("2021-04-30"),
            "h",
            LEAVER,
            at("2020-12-30 10:00"),
            30,
            "FALSE",
            "FALSE",
        ),
    ],
}


def to_decimals(*values: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, values))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_input(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize(
    ("correction", "column", "before", "after"),
    [
        ("service", "made_custserv", [1, 1, 0, 0], [1, 0, 0, 0]),
        (
            "tenure",
            "years_under_contract",
            to_decimals("2.91", "2.91", ".21", ".08"),
            to_decimals(".17", ".25", ".21", ".08"),
        ),
        ("label", "churned", [0, 0, 1, 1], [0, 0, 1, 0]),
    ],
)
def test_case_table_correction_changes_only_its_column(
    spark, folder, correction, column, before, after
):
    star = Star(spark, folder)
    baseline, corrected = (
        [
            row.asDict()
            for row in sorted(
                build_case_table(
                    star.fact, star.customers, DEFAULT_WINDOW, corrections
                ).collect()
            )
        ]
        for corrections in ([], [correction])
    )
    assert [case.pop(column) for case in baseline + corrected] == [*before, *after]
    assert baseline == corrected
