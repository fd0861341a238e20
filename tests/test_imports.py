"""Tests for importing CSV exports and call files. All test data, valid or malformed, is synthetic."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from callmart.sources.csv_import import (
    EXPORTED_TABLES,
    import_exports,
    import_profile,
    read_export,
)
from callmart.sources.store import Store
from tests.support import assert_same_rows, session_settings, write_export

TRICKY_CHARACTERS = '",\n\r\0 \\#0é😀'
TRICKY_TEXTS = [
    None,
    "NA",
    *(
        "".join(chars)
        for size in range(4)
        for chars in product(TRICKY_CHARACTERS, repeat=size)
    ),
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("left_out", ["", "\n", "\r\n"])
def test_special_characters_round_trip(spark, tmp_path, line_end, left_out):
    texts = [text for text in TRICKY_TEXTS if not set(text or "") & set(left_out)]
    rows = [
        (text, middle_value, text)
        for text in texts
        for middle_value in (None, "", text)
    ]
    csv_path = write_export(tmp_path, "nrs_descriptor", rows, line_end)
    assert_same_rows(read_export(spark, csv_path, "nrs_descriptor"), rows)


def test_file_without_multiline_values_is_split_into_partitions(spark, tmp_path):
    rows = [(i, 'a, "b"') for i in range(1_000)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = read_export(
            spark, write_export(tmp_path, "rate_types", rows), "rate_types"
        )
        assert loaded_df.select(F.spark_partition_id()).distinct().count() > 10
        assert_same_rows(loaded_df, rows)


def test_line_endings_and_multiline_values_are_handled_per_file(spark, tmp_path):
    single_line_rows = [(i, None if i % 2 else "text") for i in range(1_000)]
    files = {
        "plain.csv": (single_line_rows, "\r\n"),
        "with [a] break%20.csv": ([(1, "two\nlines"), (2, None)], "\n"),
        "with another.csv": (
            [(3, "two\r\nlines"), (4, "bare\nbreak"), (5, None)],
            "\r\n",
        ),
    }
    for name, (rows, line_end) in files.items():
        Path(write_export(tmp_path, "rate_types", rows, line_end)).rename(
            tmp_path / name
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        loaded_df = read_export(spark, str(tmp_path), "rate_types")
        assert loaded_df.select(F.spark_partition_id()).distinct().count() > 10
        assert_same_rows(loaded_df, [row for rows, _ in files.values() for row in rows])


@pytest.mark.parametrize(
    ("table", "content"),
    [
        ("call_rates", "plan.id,call.type.id,cost.per.minute\n1,2,0.10\n"),
        ("call_rates", "call.type.id,plan.id\n1,2,0.10\n"),
        ("call_rates", "call.type.id,plan.id,cost.per.minute\n1,2\n"),
        ("call_rates", "call.type.id,plan.id,cost.per.minute\n1,2,0.10,4\n"),
        ("call_rates", "call.type.id,plan.id,cost.per.minute\n1,two,0.10\n"),
        ("call_rates", "call.type.id,plan.id,cost.per.minute\n1,2,0.105\n"),
        ("contract_plans", 'id,name\n1,"stray " quote"\n'),
        ("contract_plans", 'id,name\n1,"two "stray" quotes"\n'),
        ("contract_plans", 'id,name\n1,"never closed\n2,swallowed\n'),
        (
            "voicemails",
            "connection.id,phone.number,call.time,duration,call.type.id\na,b,2021-02-30 10:00:00,1,5\n",
        ),
    ],
)
def test_malformed_file_aborts_entire_import(spark, tmp_path, table, content):
    write_export(tmp_path, "rate_types", [(1, "day")])
    (tmp_path / f"{table}.csv").write_text(content)
    with pytest.raises(
        Exception, match="MALFORMED|header|decimal places|Unescaped quote|never closed"
    ):
        import_exports(
            spark, str(tmp_path), str(tmp_path / "imported"), ["rate_types", table]
        )
    assert not Store(spark, str(tmp_path / "imported")).outputs
