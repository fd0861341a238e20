"""Column expressions for dates and timezone-naive timestamps.

Call times have no time zone. This module avoids ``date_trunc``, ``date_format`` and ``months_between``
because they convert through the session time zone, shifting timestamps that fall in a daylight saving gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
# The four day parts and their default start hours.
DAY_PARTS = "Night Morning Afternoon Evening".split()
DAY_PART_STARTS = (0, 6, 12, 18)

YEARS_TYPE = DecimalType(7, 2)

# Fractional months always assume a 31-day month.
_DAYS_PER_MONTH = 31
_SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_YEAR_FIRST_PATTERN = r"\A([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2}|[A-Za-z]{3})/([0-9]{4})\z"


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date_leniently(text: Column) -> Column:
    """Parse a date such as 2021-3-1, 2021/03/01, 1/3/2021 or 01/MAR/2021 (all 1 March), returning null if invalid."""

    def extract_field(year_first_group: int, day_first_group: int) -> Column:
        pattern_groups = (
            (_YEAR_FIRST_PATTERN, year_first_group),
            (_DAY_FIRST_PATTERN, day_first_group),
        )
        return F.concat(
            *(
                F.regexp_extract(text, pattern, group)
                for pattern, group in pattern_groups
            )
        )

    year = extract_field(1, 3)
    month = extract_field(3, 2)
    day = extract_field(4, 1)
    month_position = F.array_position(
        F.lit([name[:3].lower() for name in MONTH_NAMES]), F.lower(month)
    )
    month_num = F.when(month_position > 0, month_position.cast("string")).otherwise(
        month
    )
    return parse_date(
        F.concat_ws("-", year, F.lpad(month_num, 2, "0"), F.lpad(day, 2, "0"))
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timezone-naive timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _truncate_to_day(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def truncate_to_second(timestamp: Column) -> Column:
    """Truncate a timestamp to the second."""
    return _truncate_to_day(timestamp) + F.make_dt_interval(
        secs=F.floor(_second_of_day(timestamp))
    )


def month_name(month_num: Column) -> Column:
    """Return the English name for a month number (1-12)."""
    return F.get(F.lit(MONTH_NAMES), month_num - 1)


def day_name(timestamp: Column) -> Column:
    """Return the English name of the day of the week."""
    return F.get(F.lit(DAY_NAMES), F.weekday(timestamp))


def time_of_day(
    timestamp: Column, start_hours: Sequence[int] = DAY_PART_STARTS
) -> Column:
    """Map a timestamp to Night, Morning, Afternoon or Evening using ``start_hours``. A day part may span midnight."""
    if len(start_hours) != len(DAY_PARTS) or len(
        set(start_hours).intersection(range(24))
    ) != len(DAY_PARTS):
        raise ValueError(
            "The parts of a day begin at four different hours from 0 to 23."
        )
    day_part_by_hour = [
        min(
            zip(((hour - start) % 24 for start in start_hours), DAY_PARTS, strict=True)
        )[1]
        for hour in range(24)
    ]
    return F.get(F.split(F.lit(" ".join(day_part_by_hour)), " "), F.hour(timestamp))


def whole_years_between(start: Column, end: Column) -> Column:
    """Return the completed years between two dates, as for an age. Negative if ``end`` precedes ``start``."""
    return F.floor(_years_between(start, end)).cast("int")


def years_between(start: Column, end: Column) -> Column:
    """Return the years between two dates to two decimal places. Negative if ``end`` precedes ``start``."""
    return _years_between(start, end).cast(YEARS_TYPE)


def months_between_timestamps(start: Column, end: Column) -> Column:
    """Return the fractional months between two timezone-naive timestamps.

    The result is a whole number if both fall on the same day of the month or both fall on a month end.
    """
    days = _day_of_month_difference(start, end)
    seconds = days * _SECONDS_PER_DAY + _second_of_day(end) - _second_of_day(start)
    fraction = F.when(
        days != 0, seconds / (_DAYS_PER_MONTH * _SECONDS_PER_DAY)
    ).otherwise(0)
    return calendar_months_between(start, end) + fraction


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def _years_between(start: Column, end: Column) -> Column:
    return (
        calendar_months_between(start, end)
        + _day_of_month_difference(start, end) / _DAYS_PER_MONTH
    ) / 12


def _day_of_month_difference(start: Column, end: Column) -> Column:
    return F.when(_is_month_end(start) & _is_month_end(end), 0).otherwise(
        F.day(end) - F.day(start)
    )


def _is_month_end(timestamp: Column) -> Column:
    return timestamp.cast("date") == F.last_day(timestamp)


def _truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def _second_of_day(timestamp: Column) -> Column:
    return (timestamp - _truncate_to_day(timestamp)).cast(DecimalType(11, 6))
