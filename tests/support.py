"""Helpers for writing small input folders and comparing results."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callmart.sources.csv_import import export_header
from callmart.sources.schemas import SCHEMAS
from callmart.sources.store import Store

# Disable broadcast joins and partition coalescing so that small tables are planned like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# A time zone with a DST gap from 01:00 to 02:00 on 2021-03-28.
DST_TIMEZONE_CONF = {"spark.sql.session.timeZone": "Europe/Dublin"}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def add_file(folder: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Atomically append the rows to an input table as one Parquet file, so streams never see a partial file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    temp_file = table_dir / ".draft"
    pq.write_table(arrow_table, temp_file)
    temp_file.rename(table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet")


def write_input(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write an input folder and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def write_export(folder: Path, table: str, rows, line_ending: str = "\n") -> str:
    """Write a table in the billing system's CSV export format and return the file path."""

    def format_field(value) -> str:
        return (
            ""
            if value is None
            else (
                '"' + value.replace('"', '""') + '"'
                if isinstance(value, str)
                else str(value)
            )
        )

    path = folder / f"{table}.csv"
    path.write_bytes(
        "".join(
            ",".join(map(format_field, row)) + line_ending
            for row in [export_header(table), *rows]
        ).encode()
    )
    return str(path)


def run_sql(
    statement: str, input_folder: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query against an input folder and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_folder, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        dtypes = [str(dtype).lower() for dtype in result.types]
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes, strict=True)
        ]
        return columns, result.fetchall()


def fetch_sql_rows(statement: str, input_folder: str) -> list[tuple]:
    """Run a DuckDB query against an input folder and return its rows."""
    return run_sql(statement, input_folder)[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are rounded to nine decimal places."""

    def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
        local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in local_rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_matches_sql(
    actual: DataFrame, statement: str, input_folder: str
) -> list[Row]:
    """Assert that the DataFrame's columns, types and rows match the DuckDB result, and return its rows."""
    expected_dtypes, expected_rows = run_sql(statement, input_folder)
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} differ from {expected_dtypes}"
    rows = actual.collect()
    assert_same_rows(rows, expected_rows)
    return rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def counted_records(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count records ``read``, ``shuffled`` and ``written`` by tasks, using an event log in ``folder`` parsed on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    counts = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir_uri, log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
            metrics := json.loads(line).get("Task Metrics")
        ):
            counts["read"] += metrics["Input Metrics"]["Records Read"]
            counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            counts["written"] += metrics["Output Metrics"]["Records Written"]


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def crash_in(
    method: str, after_calls: int = 0, when_done: bool = False
) -> Iterator[None]:
    """Inject a failure into a ``Store`` method and assert that the block raises it.

    The first ``after_calls`` calls succeed. Later calls fail before the method runs, or after it if ``when_done``.
    """
    original_method = getattr(Store, method)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) < after_calls:
            return original_method(*args, **kwargs)
        if when_done:
            original_method(*args, **kwargs)
        raise InjectedFailure("made-up crash")

    with patch.object(Store, method, inject_failure), pytest.raises(
        (InjectedFailure, StreamingQueryException), match="made-up crash"
    ):
        yield


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started_for_selected_queries(
    request: pytest.FixtureRequest, job: Callable
) -> Iterator[dict[Callable, Future]]:
    """Submit ``job`` for each distinct ``query`` in the module's selected tests and yield the futures by query.

    Four jobs run concurrently because a single job leaves most cores idle.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        selected_queries = dict.fromkeys(
            test.callspec.params["query"] for test in tests
        )
        yield {query: pool.submit(job, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)
