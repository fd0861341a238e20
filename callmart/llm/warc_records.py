"""Read WARC files (ISO 28500) into one row per record and parse their headers into columns."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES = 1 << 23
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = "\r\n\r\n"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under a path into rows of file ``path`` and raw ``record`` bytes.

    Each task holds one file in memory (typically about 1 GB, and it must be under 2 GB) and unpacks it record by
    record. A corrupt or truncated file raises an error with its path to prevent silent data loss.
    """

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                try:
                    for records in _record_batches(content.as_buffer()):
                        yield pa.record_batch(
                            {"path": [file_path] * len(records), "record": records}
                        )
                except (EOFError, OSError, ValueError) as error:
                    raise ValueError(
                        f"{file_path} is not a whole WARC file: {error}"
                    ) from error

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "path string, record binary")


def parse_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse each row's raw WARC record into columns using Spark SQL. Other input columns are ignored.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``refers_to``, ``payload_digest``,
    ``is_whole`` (neither truncated nor segmented) and, if the block is an HTTP response, its ``status``,
    ``http_head`` and ``payload``. Null, empty and malformed records are kept, with nulls for missing fields.
    """
    raw = F.col("raw")
    # Casting to string allows searching the bytes without decoding or copying them.
    with_header = records.select(F.col(record_col).alias("raw")).withColumn(
        "head", _bytes_before(raw, _BLANK_LINE)
    )
    decoded = with_header.withColumn(
        "fields", F.make_valid_utf8(F.col("head").cast("string"))
    )
    unfolded = decoded.withColumn(
        "fields",
        F.when(F.col("fields").startswith("WARC/"), _unfold_headers(F.col("fields"))),
    )

    def get_field(name: str) -> Column:
        return header_value(F.col("fields"), name)

    with_size = unfolded.withColumn("size", get_field("Content-Length").try_cast("int"))
    with_block = with_size.withColumn(
        "block",
        F.substring(raw, F.length("head") + len(_BLANK_LINE) + 1, F.col("size")),
    )
    # Some servers use LF line endings instead of CRLF.
    with_crlf_header = with_block.withColumn(
        "strict", _bytes_before(F.col("block"), _BLANK_LINE)
    )
    with_http_header = with_crlf_header.withColumn(
        "http", _bytes_before(F.col("strict"), "\n\n")
    )
    separator_length = F.when(F.length("http") < F.length("strict"), 2).otherwise(
        len(_BLANK_LINE)
    )
    is_response = F.substring("http", 1, 5) == F.lit(b"HTTP/")
    http_head = F.when(is_response, _unfold_headers(F.decode("http", "ISO-8859-1")))
    is_incomplete = get_field("WARC-(?:Truncated|Segment-Number)").isNotNull() | (
        F.length("block") < F.col("size")
    )
    return with_http_header.select(
        get_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_field("WARC-Type")).alias("warc_type"),
        F.btrim(get_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        get_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Refers-To").alias("refers_to"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        F.coalesce(~is_incomplete, F.lit(False)).alias("is_whole"),
        F.regexp_extract(http_head, r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        http_head.alias("http_head"),
        F.when(
            is_response, F.substr("block", F.length("http") + separator_length + 1)
        ).alias("payload"),
    )


def header_value(header_block: Column, name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is missing or empty."""
    value = F.btrim(
        F.regexp_extract(header_block, rf"(?i)\n{name}:([^\r\n]*)", 1), F.lit(" \t")
    )
    return F.get(F.array_remove(F.array(value), ""), 0)


def _bytes_before(data: Column, delimiter: str) -> Column:
    return F.substring_index(data.cast("string"), delimiter, 1).cast("binary")


def _unfold_headers(header_block: Column) -> Column:
    return F.regexp_replace(header_block, r"\r?\n[ \t]+", " ")


def _record_batches(content: pa.Buffer) -> Iterator[list[bytes]]:
    source = pa.BufferReader(content)
    stream = (
        gzip.GzipFile(fileobj=source)
        if content[:2] == _GZIP_MAGIC
        else io.BufferedReader(source)
    )
    records, batch_bytes = [], 0
    while version_line := stream.readline():
        if version_line.isspace():
            continue
        lines = [version_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header_block = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header_block)
        if not version_line.startswith(b"WARC/") or not length_match:
            raise ValueError("a record lacks its version or its length")
        records.append(header_block + stream.read(int(length_match[1])))
        if len(records[-1]) < len(header_block) + int(length_match[1]):
            raise EOFError("it ends inside a record")
        batch_bytes += len(records[-1])
        if batch_bytes >= _BATCH_BYTES:
            yield records
            records, batch_bytes = [], 0
    if records:
        yield records
