"""Deduplication, upserts and change log merges for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.operators.joins import split_by_keys

CHANGED_IN = "_changed_in"
IS_PRESENT = "_is_present"


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, followed by any ``extras`` aggregated over all the key's rows.

    This uses an aggregation rather than a window, so each task reduces a key to one row before the shuffle.
    """
    latest = F.max_by(
        F.struct(*(name for name in df.columns if name not in key_cols)),
        F.struct(*order_cols),
    )
    grouped = df.groupBy(*key_cols).agg(latest.alias("_latest"), *extras)
    original_cols = [
        name if name in key_cols else f"_latest.{name}" for name in df.columns
    ]
    return grouped.select(*original_cols, *grouped.columns[len(key_cols) + 1 :])


def upsert(target: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``target`` with rows inserted or replaced from ``updates``. Key matching is null-safe."""
    combined = target.withColumn("_is_new", F.lit(False)).unionByName(
        updates.withColumn("_is_new", F.lit(True))
    )
    return latest_per_key(combined, key_cols, ["_is_new"]).drop("_is_new")


def apply_changes(
    target: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``target`` with a change log applied.

    ``changes`` has the target's columns plus :data:`CHANGED_IN` and :data:`IS_PRESENT`. The latest change per key is
    applied, and upserts take precedence over deletes on a tie. Key matching is null-safe. Nearly all unchanged
    rows bypass the shuffle.
    """
    keyed_target, keyed_changes = (
        df.withColumn("_key", F.struct(*key_cols)) for df in (target, changes)
    )
    candidates, unchanged = split_by_keys(keyed_target, keyed_changes, ["_key"])
    originals = candidates.drop("_key").withColumns(
        {CHANGED_IN: F.lit(0), IS_PRESENT: F.lit(True)}
    )
    latest = latest_per_key(
        changes.unionByName(originals), key_cols, [CHANGED_IN, IS_PRESENT]
    )
    return unchanged.drop("_key").unionByName(
        latest.filter(IS_PRESENT).drop(CHANGED_IN, IS_PRESENT)
    )


def filter_newer_messages(
    messages: DataFrame, applied: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Keep messages that are newer, by ``order_cols``, than the last one applied to their key, if any.

    Both inputs must have one row per key.
    """
    last_applied = split_by_keys(applied, messages, [key])[0].select(
        key, F.struct(*order_cols).alias("_applied")
    )
    is_newer = F.col("_applied").isNull() | (F.struct(*order_cols) > F.col("_applied"))
    return (
        messages.join(last_applied, key, "left")
        .filter(is_newer)
        .select(*messages.columns)
    )
