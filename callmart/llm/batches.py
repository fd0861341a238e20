"""Helpers for passing Spark's Arrow batches to NumPy code in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from callmart.llm.ragged import bounded_slices, run_starts

# Intermediate arrays are tens of times larger than the input text. A text over this limit gets its own chunk.
CHUNK_BYTES = 1 << 19
# The JVM and the Python worker both buffer a few batches off-heap, 64 MB each by default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 23


def text_or_empty(column: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes for a string array, or ``limit`` elements for a list array."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return bounded_slices(sizes.fill_null(0).to_numpy(), limit)


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` chunk by chunk. ``func`` must return one value per row."""
    _limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch, limit):
                yield func(batch[chunk_slice])

    # Marking the UDF nondeterministic stops the optimizer from re-evaluating it for each reference to its result.
    return process_chunks.asNondeterministic()


def map_chunks(
    df: DataFrame,
    size_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows, bounded by the total size of their ``size_col`` values."""

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch[size_col], limit):
                yield func(batch[chunk_slice])

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_chunks, schema)


def map_rows(
    df: DataFrame, size_col: str, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_chunks`, but ``func`` takes the values of one row and returns zero or more rows."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_rows(chunk: pa.RecordBatch) -> pa.RecordBatch:
        results = [
            result for row in chunk.to_pylist() for result in func(*row.values())
        ]
        return pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return map_chunks(df, size_col, process_rows, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches sorted by an integer ``key``, never splitting a group across batches.

    Unlike ``applyInArrow``, this processes many small groups per call. The caller must bound the group size.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = run_starts(batch[key].to_numpy())[-1]
            if last_group_start:
                yield from func(
                    pa.concat_batches([*buffered, batch[:last_group_start]])
                )
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from func(pa.concat_batches(buffered))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_batches, schema)
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already sets it. This does not affect results."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
