"""Detection of hot keys that would skew a shuffle partition, such as a switchboard's phone number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
# A key is hot if it would fill half of an average partition and has enough sampled rows for a reliable estimate.
HOT_KEY_PARTITION_SHARE = 0.5
MIN_SAMPLED_ROWS = 10


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_filter(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys, which may include null, or ``None`` if there are none.

    The key columns are scanned once and sampled. There can be at most twice as many hot keys as partitions. The
    predicate is deterministic and never null, so it splits any table with these key columns consistently.
    """
    # Cast to string so that join keys of different types (int and bigint) hash to the same value.
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in key_cols))
    max_hot_keys = int(shuffle_partitions(df.sparkSession) / HOT_KEY_PARTITION_SHARE)
    sample = (
        df.select(*key_cols)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key_hash"))
    )
    counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    threshold = max(counts.pop(None, 0) / max_hot_keys, MIN_SAMPLED_ROWS)
    hot_key_hashes = [
        hash_value for hash_value, count in counts.items() if count >= threshold
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None
