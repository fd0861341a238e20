"""Exact column statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name, row_count, null_count, distinct_count`` for each column, using a single scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
