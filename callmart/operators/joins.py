"""Many-to-one joins against lookup tables with one row per key.

There are two kinds of lookup table. Code lists (tariffs, plans, area codes) do not grow with traffic and
use :func:`broadcast_if_small`. Tables that do grow use :func:`lookup` if most rows have a match
(customers), or :func:`sparse_lookup` if few do (corrections).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.operators.frames import materialize
from callmart.operators.skew import hot_key_filter, shuffle_partitions

# Sizes are Spark's estimates, which are based on compressed file sizes.
CODE_LIST_MAX_BYTES = 8 * 1024 * 1024
# Up to this table size per partition, use a shuffle hash join instead of a sort-merge join.
HASHED_PARTITION_MAX_BYTES = 4 * 1024 * 1024
# The Bloom filter uses one 64-bit word per four keys, capped at 32 MB. More keys only raise the false positive rate.
FILTER_KEYS_PER_WORD = 4
FILTER_BITS_PER_KEY = 4
FILTER_MAX_WORDS = 4 * 1024 * 1024
FILTER_WORDS_PER_ROW = 32

Merge = Callable[[DataFrame], DataFrame]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the code list is within the size limit. A larger one falls back to a shuffle join."""
    return F.broadcast(df) if is_small(df) else df


def is_small(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within :data:`CODE_LIST_MAX_BYTES`."""
    return _estimated_bytes(table) <= CODE_LIST_MAX_BYTES


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(table) <= threshold


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    merge: Merge = lambda df: df,
) -> DataFrame:
    """Compute ``merge(df).join(table, on, how)`` with skew handling. ``table`` must have one row per key.

    The table is broadcast if it fits. Otherwise, rows with hot keys stay distributed and are joined to a
    broadcast of just the matching table rows, while all other rows are shuffled by join key.

    ``merge`` is an optional aggregation, such as deduplication, whose grouping columns include the join keys. Passing
    it here lets it share a single shuffle with the join. ``df`` is read up to three times, so it should be a plain
    scan. ``how`` is left, inner, left_semi or left_anti.
    """
    keys = list(on)
    if fits_broadcast(table):
        return merge(df).join(F.broadcast(table), keys, how)

    use_hash_join = _estimated_bytes(
        table
    ) <= HASHED_PARTITION_MAX_BYTES * shuffle_partitions(df.sparkSession)

    def shuffle_join(subset: DataFrame) -> DataFrame:
        return merge(subset.repartition(*keys)).join(
            table.hint("shuffle_hash") if use_hash_join else table, keys, how
        )

    is_hot_key = hot_key_filter(df, keys)
    if is_hot_key is None:
        return shuffle_join(df)
    hot_joined = merge(df.filter(is_hot_key)).join(
        F.broadcast(table.filter(is_hot_key)), keys, how
    )
    return shuffle_join(df.filter(~is_hot_key)).union(hot_joined)


def sparse_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Compute ``df.join(table, on, how)`` while keeping most unmatched rows out of the shuffle.

    The table is broadcast if it fits. Otherwise, only rows that pass a Bloom filter of its keys are joined, and
    the rest bypass the shuffle. Both sides are read more than once, so they should be plain scans. ``how`` is
    left, inner, left_semi or left_anti. The columns of ``df`` come first, in their original order.
    """
    keys = list(on)
    if fits_broadcast(table):
        joined = df.join(F.broadcast(table), keys, how)
    else:
        candidates, unmatched = split_by_bloom_filter(df, table, keys)
        joined = candidates.join(table, keys, how)
        if how in ("left", "left_anti"):
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
    ordered_cols = dict.fromkeys([*df.columns, *joined.columns])
    return joined.select(
        *("`" + name.replace("`", "``") + "`" for name in ordered_cols)
    )


def split_by_keys(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and unmatched rows without shuffling it.

    The candidates include every row with a match in ``table``, and possibly a few false positives.
    """
    table_keys = table.select(*on)
    if not fits_broadcast(table_keys):
        return split_by_bloom_filter(df, table_keys, on)
    return sparse_lookup(df, table_keys, on, "left_semi"), sparse_lookup(
        df, table_keys, on, "left_anti"
    )


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``table`` and rows whose key is definitely not.

    Key matching is null-safe. The filter is a broadcast DataFrame of at most :data:`FILTER_MAX_WORDS` words.
    """
    n_words = min(table.count() // FILTER_KEYS_PER_WORD + 1, FILTER_MAX_WORDS)
    # Cast to string so that join keys of different types (int and bigint) hash to the same value.
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in on))
    word_index = F.shiftrightunsigned("_key_hash", 6 * FILTER_BITS_PER_KEY) % n_words
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(_key_hash >> {6 * n} & 63))"
            for n in range(FILTER_BITS_PER_KEY)
        )
    )
    row_index = F.floor(word_index / FILTER_WORDS_PER_ROW)
    offset = (word_index % FILTER_WORDS_PER_ROW).cast("int")
    offsets = F.sequence(F.lit(0), F.lit(FILTER_WORDS_PER_ROW - 1))
    bloom_filter = (
        table.select(key_hash.alias("_key_hash"))
        .groupBy(row_index.alias("_filter_row"), offset.alias("place"))
        .agg(F.bit_or(mask).alias("bits"))
        .groupBy("_filter_row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "bits"))).alias("words")
        )
        .select(
            "_filter_row",
            F.transform(offsets, lambda i: F.col("words")[i]).alias("_filter_words"),
        )
    )

    probed = df.select(F.struct("*").alias("_row"), key_hash.alias("_key_hash"))
    probed = probed.join(
        F.broadcast(bloom_filter), row_index == F.col("_filter_row"), "left"
    )
    might_contain = F.get("_filter_words", offset).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_contain).select("_row.*"), probed.filter(
        ~might_contain
    ).select("_row.*")


def as_of_lookup(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    day: Column,
    valid_from: str,
    merge: Merge = lambda df: df,
) -> DataFrame:
    """As-of join each row to the version of its key with the latest ``valid_from`` date on or before ``day``.

    A range join would pair each row with every version of its key. Instead, rows and versions are sorted together
    per key and the latest version is forward-filled. For hot keys, the fill runs on distinct days only and is then
    joined back to the rows. ``versions`` must have no null keys. See :func:`lookup` for ``merge``.
    """

    def shuffle_join(subset: DataFrame) -> DataFrame:
        return _carry_forward(
            merge(subset.repartition(key)).withColumn("_day", day),
            versions,
            key,
            valid_from,
        )

    is_hot_key = hot_key_filter(df, [key])
    if is_hot_key is None:
        return shuffle_join(df).drop("_day")
    hot_key_days = df.filter(is_hot_key).select(key, day.alias("_day")).distinct()
    daily_versions = materialize(
        _carry_forward(hot_key_days, versions.filter(is_hot_key), key, valid_from),
        "versions-by-day",
    )
    hot_joined = (
        merge(df.filter(is_hot_key))
        .withColumn("_day", day)
        .join(broadcast_if_small(daily_versions), [key, "_day"], "left")
    )
    return shuffle_join(df.filter(~is_hot_key)).unionByName(hot_joined).drop("_day")


def longest_prefix_lookup(
    df: DataFrame, text: Column, codes: DataFrame, prefix: str, max_length: int
) -> DataFrame:
    """Add the columns of the ``codes`` row whose ``prefix`` is the longest prefix match for ``text``.

    All values come from that row, including nulls; there is no fallback to a shorter match. This uses one
    equi-join per prefix length, because a ``startswith`` join would compare every row with every code.
    """
    value_cols = [name for name in codes.columns if name != prefix]
    by_prefix = broadcast_if_small(codes).select(
        F.col(prefix).cast("string"), F.struct(*value_cols)
    )
    lengths_desc = range(max_length, 0, -1)
    joined = df
    for length in lengths_desc:
        candidates = by_prefix.toDF(f"_prefix{length}", f"_code{length}")
        joined = joined.join(
            candidates,
            F.substring(text, 1, length) == F.col(f"_prefix{length}"),
            "left",
        )
    longest_match = F.coalesce(*(f"_code{length}" for length in lengths_desc))
    return joined.select(
        *df.columns, *(longest_match[name].alias(name) for name in value_cols)
    )


def _estimated_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _carry_forward(
    df: DataFrame, versions: DataFrame, key: str, valid_from: str
) -> DataFrame:
    values = F.struct(*(name for name in versions.columns if name != key))
    version_starts = versions.repartition(key).select(
        key, F.col(valid_from).alias("_day"), values.alias("_starting")
    )
    is_input_row = F.col("_starting").isNull()
    window = (
        Window.partitionBy(key)
        .orderBy("_day", is_input_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("_version", F.last("_starting", ignorenulls=True).over(window))
        .filter(is_input_row)
        .select(*df.columns, "_version.*")
    )
