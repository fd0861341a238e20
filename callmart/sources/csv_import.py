"""Lossless import of the billing system's CSV exports into typed tables."""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from callmart.operators.frames import union_all
from callmart.operators.profile import profile_columns
from callmart.session import map_concurrently
from callmart.sources.schemas import CALL_FEEDS, SCHEMAS
from callmart.sources.store import Output, Store

EXPORTED_TABLES = (
    *CALL_FEEDS,
    "customers",
    "call_rates",
    "contract_plans",
    "rate_types",
)

# Most headers are the column names with underscores replaced by dots. These two exports use short names instead.
_SHORT_HEADERS = {"contract_plans": ["id", "name"], "rate_types": ["id", "name"]}

_ANY_DECIMAL = DecimalType(38, 20)


def export_header(table: str) -> list[str]:
    """Return the expected CSV header for the table's export file."""
    return _SHORT_HEADERS.get(table) or [
        name.replace("_", ".") for name in StructType.fromDDL(SCHEMAS[table]).names
    ]


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV export file or folder using the table's declared schema.

    An empty field is read as null and ``""`` as an empty string. A mismatched header or malformed row fails the job.
    Large files are split across tasks, except those with line breaks inside quotes: their record boundaries are
    ambiguous, so each is parsed by a single task. One file never affects how another is parsed.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    export_fields = [
        StructField(
            name,
            _ANY_DECIMAL if isinstance(field.dataType, DecimalType) else field.dataType,
        )
        for name, field in zip(export_header(table), schema, strict=True)
    ]
    df = union_all(
        spark.read.csv(
            paths,
            schema=StructType(export_fields),
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            multiLine=line_ending is not None,
            # Auto-detecting the line ending would also make the parser normalize line breaks inside quotes.
            lineSep=line_ending,
            escape='"',
            charToEscapeQuoteEscaping='"',
            unescapedQuoteHandling="RAISE_ERROR",
            # The default nullValue makes Spark read "" as null, so use a sentinel that matches no field.
            nullValue=uuid.uuid4().hex,
        )
        for line_ending, paths in _group_files_by_line_ending(spark, path).items()
    )
    decimal_casts = {
        field.name: _cast_without_rounding(field)
        for field in schema
        if isinstance(field.dataType, DecimalType)
    }
    return df.toDF(*schema.names).withColumns(decimal_casts)


def import_exports(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    tables: Sequence[str] = EXPORTED_TABLES,
) -> Store:
    """Load ``<table>.csv`` for each table and publish all tables atomically.

    The output folder can then be used as the input folder of any other job.
    """
    store = Store(spark, output_folder)

    def import_table(table: str) -> Output:
        return store.write(
            table, read_export(spark, f"{csv_folder}/{table}.csv", table)
        )

    store.publish(*map_concurrently(spark, import_table, tables))
    return store


def import_profile(store: Store) -> DataFrame:
    """Return row, null and distinct counts for each imported column, for reconciliation with the source system."""
    return union_all(
        profile_columns(store.read(table)).select(F.lit(table).alias("table_name"), "*")
        for table in store.outputs
    )


def _group_files_by_line_ending(
    spark: SparkSession, path: str
) -> dict[str | None, list[str]]:
    """Group files that have multiline quoted fields by line ending, with all other files under ``None``.

    Raises ``ValueError`` on an unclosed quote, since the parser would read the rest of the file as one value.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    unbalanced_line_counts = dict(
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.sum(quote_count % 2))
        .collect()
    )
    if unclosed_quote_files := [
        file for file, count in unbalanced_line_counts.items() if count % 2
    ]:
        raise ValueError(f"A quote is never closed in {min(unclosed_quote_files)}.")
    multiline_files = [
        _escape_glob(file) for file, count in unbalanced_line_counts.items() if count
    ]
    if not multiline_files:
        return {None: [path]}

    first_blocks = spark.read.text(multiline_files, lineSep="\n").filter(
        F.col("_metadata.file_block_start") == 0
    )
    header_ending = F.when(F.first(F.col("value").endswith("\r")), "\r\n").otherwise(
        "\n"
    )
    line_endings = dict(
        first_blocks.groupBy("_metadata.file_path").agg(header_ending).collect()
    )
    groups = defaultdict(list)
    for file in sorted(unbalanced_line_counts):
        groups[line_endings.get(file)].append(_escape_glob(file))
    return groups


def _escape_glob(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _cast_without_rounding(field: StructField) -> Column:
    cast_value = F.col(field.name).cast(field.dataType)
    scale_error = F.raise_error(
        f"A value of {field.name} has more than {field.dataType.scale} decimal places."
    )
    return F.when(cast_value != F.col(field.name), scale_error).otherwise(cast_value)
