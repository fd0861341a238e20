"""Tests that the date dimension check finds all orphan timestamps without shuffling the matched ones."""

from datetime import datetime, timedelta

from callmart.operators.frames import small_frame
from callmart.warehouse.quality import find_orphan_call_times
from tests.support import assert_same_rows, counted_records


def test_orphan_call_time_check_shuffles_at_minute_grain(
    spark, as_if_large, daylight_saving_zone, tmp_path
):
    dim_rows = [
        (datetime(2021, 3, 28) + timedelta(seconds=second),) for second in range(20_000)
    ]
    orphan_rows = [dim_rows.pop(3_659)] * 2 + [
        (datetime(2021, 3, 28, 0, 0, 1, 500_000),),
        (datetime(1969, 1, 1, 0, 0, 7),),
    ]
    calls_df = small_frame(
        spark, [*dim_rows, *orphan_rows, (None,)], "call_time timestamp_ntz"
    )
    expected = {
        "2021-03-28 01:00:59": 2,
        "2021-03-28 00:00:01.5": 1,
        "1969-01-01 00:00:07": 1,
    }
    with counted_records(spark, tmp_path) as record_counts:
        orphans_df = find_orphan_call_times(
            calls_df, small_frame(spark, dim_rows, "date_long timestamp_ntz")
        )
        assert_same_rows(
            orphans_df, [("fact_date", *violation) for violation in expected.items()]
        )
    assert record_counts["shuffled"] < 2_000
