"""Repeatable buckets for splitting and sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column, buckets: int = 100, seed: int = 0) -> Column:
    """A number from 0 to ``buckets - 1`` that depends on nothing but ``key`` and ``seed``.

    It is the first eight hex digits of the MD5 of ``"<seed>:<key>"`` modulo ``buckets``, which any other
    tool can reproduce. Unlike ``randomSplit``, it does not change with partitioning or when a task is retried.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast(
        "int"
    )
