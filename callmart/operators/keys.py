"""Primary and foreign key checks that return violations, since Parquet does not enforce constraints."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.operators.frames import materialize
from callmart.operators.joins import split_by_keys

# The hash space has this many values per row, so about one in this many unique keys collides with another.
FINGERPRINTS_PER_ROW = 256


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, as ``key_value, row_count, version_count``.

    ``version_count`` is the number of distinct rows, so 1 means they are exact duplicates. For most rows, only a
    short hash of the key is shuffled. Rows that share a hash are then compared in full.
    """
    fingerprint = F.pmod(
        F.xxhash64(_format_key(key_cols)), F.lit(FINGERPRINTS_PER_ROW * df.count() + 1)
    )
    hashed = df.filter(_is_key_complete(key_cols)).withColumn(
        "_fingerprint", fingerprint
    )
    duplicate_hashes = (
        count_keys(hashed, ["_fingerprint"])
        .filter(F.col("row_count") > 1)
        .drop("row_count")
    )
    possible_duplicates, _ = split_by_keys(
        hashed, materialize(duplicate_hashes, "repeated-keys"), ["_fingerprint"]
    )
    candidates = possible_duplicates.drop("_fingerprint").unionByName(
        df.filter(~_is_key_complete(key_cols))
    )
    versions = candidates.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        versions.groupBy(_format_key(key_cols).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter((F.col("row_count") > 1) | F.col("key_value").isNull())
    )


def count_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the key columns and a ``row_count`` per key, as expected by :func:`find_orphan_keys`."""
    return df.groupBy(*key_cols).agg(F.count("*").alias("row_count"))


def find_orphan_keys(
    counts: DataFrame, key_cols: Sequence[str], parent_keys: DataFrame
) -> DataFrame:
    """Return keys missing from the parent table, as ``key_value, row_count``. Keys containing a null are ignored.

    ``counts`` comes from :func:`count_keys`, on these columns or a superset, so that several checks can share one
    scan of the child table. ``parent_keys`` holds the parent's key columns, in the same order as ``key_cols``.
    """
    child_keys = (
        counts.groupBy(*key_cols)
        .agg(F.sum("row_count").alias("row_count"))
        .filter(_is_key_complete(key_cols))
    )
    orphans = child_keys.join(parent_keys.toDF(*key_cols), list(key_cols), "left_anti")
    return orphans.select(_format_key(key_cols).alias("key_value"), "row_count")


def _is_key_complete(key_cols: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in key_cols))


def _format_key(key_cols: Sequence[str]) -> Column:
    return F.when(
        _is_key_complete(key_cols),
        F.concat_ws("|", *(F.col(name).cast("string") for name in key_cols)),
    )
