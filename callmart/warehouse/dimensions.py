"""The customer and date dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.functions import dates
from callmart.operators.frames import small_frame
from callmart.operators.joins import longest_prefix_lookup
from callmart.operators.versions import latest_per_key

CONTRACT_COLUMNS = [
    "phone_number",
    "dob",
    "plan_id",
    "nrs",
    "contract_start_date",
    "contract_end_date",
]

# An area prefix has up to three digits and follows the leading zero of the phone number.
MAX_PREFIX_DIGITS = 3


def current_contracts(
    contracts: DataFrame, exclude: Sequence[tuple[str, date | None]] = ()
) -> DataFrame:
    """Return the latest contract for each phone, with the number of older contracts it supersedes.

    Phone numbers are reused and older contracts are not always closed, so contracts are ranked by start date only.
    Contracts matching a (phone number, birth date) pair in ``exclude`` are dropped first.
    """
    if exclude:
        exclusions = small_frame(
            contracts.sparkSession, exclude, "listed_phone string, listed_dob date"
        )
        is_excluded = (F.col("phone_number") == F.col("listed_phone")) & F.col(
            "dob"
        ).eqNullSafe(F.col("listed_dob"))
        contracts = contracts.join(exclusions, is_excluded, "left_anti")
    superseded_count = (F.count_distinct("contract_start_date") - 1).alias(
        "superseded_count"
    )
    return latest_per_key(
        contracts, ["phone_number"], ["contract_start_date"], extras=[superseded_count]
    )


def end_date() -> Column:
    """Parse the contract's first day without service. Open contracts and unparseable dates both yield null (open)."""
    return dates.parse_date(F.col("contract_end_date")).alias("end_date")


def with_repaired_end_date(contracts: DataFrame) -> DataFrame:
    """Add ``end_date``, accepting alternative date formats, and its ``status``: open, valid, repaired or unreadable."""
    raw_end_date = F.trim(F.coalesce("contract_end_date", F.lit("")))
    status = (
        F.when(raw_end_date == "", "open")
        .when(end_date().isNotNull(), "valid")
        .when(F.col("end_date").isNotNull(), "repaired")
        .otherwise("unreadable")
    )
    return contracts.withColumn(
        "end_date", dates.parse_date_leniently(raw_end_date)
    ).withColumn("status", status)


def with_age_and_tenure(contracts: DataFrame, as_of: date) -> DataFrame:
    """Add ``end_date``, ``age`` on ``as_of``, and ``years_under_contract`` up to the end date (``as_of`` if open)."""
    as_of_col = F.lit(as_of)
    age = dates.whole_years_between(F.col("dob"), as_of_col)
    tenure = dates.years_between(
        F.col("contract_start_date"), F.coalesce("end_date", as_of_col)
    )
    return contracts.select("*", end_date()).withColumns(
        {"age": age, "years_under_contract": tenure}
    )


def with_area(df: DataFrame, phone_codes: DataFrame) -> DataFrame:
    """Add ``location`` and ``county`` from the longest area prefix matching ``phone_number``."""
    digits = F.substring("phone_number", 2, MAX_PREFIX_DIGITS)
    return longest_prefix_lookup(df, digits, phone_codes, "prefix", MAX_PREFIX_DIGITS)


def date_dimension(
    records: DataFrame, day_parts: Sequence[int] = dates.DAY_PART_STARTS
) -> DataFrame:
    """Build the date dimension, with one row of calendar attributes per distinct call start time.

    ``day_parts`` are the hours at which night, morning, afternoon and evening begin.
    """
    return calendar_attributes(records.select("call_time").distinct(), day_parts)


def calendar_attributes(call_times: DataFrame, day_parts: Sequence[int]) -> DataFrame:
    """Like :func:`date_dimension`, for input that is already unique on ``call_time``."""
    call_time = F.col("call_time")
    return call_times.filter(call_time.isNotNull()).select(
        call_time.alias("date_long"),
        F.quarter(call_time).alias("quarter"),
        F.month(call_time).alias("month_num"),
        dates.month_name(F.month(call_time)).alias("month_name"),
        dates.day_name(call_time).alias("day_name"),
        dates.time_of_day(call_time, day_parts).alias("time_of_day"),
    )
