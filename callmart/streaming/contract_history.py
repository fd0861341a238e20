"""Slowly changing dimension (SCD Type 2) history of contracts, with support for out-of-order updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmart.functions import dates
from callmart.operators.frames import materialize
from callmart.operators.joins import sparse_lookup
from callmart.operators.ordering import with_lead
from callmart.sources.store import NULL_PARTITION, Output, Store, get_partition_names
from callmart.streaming.sink import publish_batches

HISTORY_TABLE = "contract_history"
# The history is partitioned by the month in which a validity period ends. Open periods go to the null partition.
CLOSED_IN = "closed_in"

_VERSION_COLUMNS = [
    "update_id",
    "phone_number",
    "is_deleted",
    "plan_id",
    "nrs",
    "contract_end_date",
    "valid_from",
]


def contract_history(versions: DataFrame) -> DataFrame:
    """Return one row per update, valid until the phone's next update. The latest is current unless it is a delete."""
    deduped = versions.select(*_VERSION_COLUMNS).distinct()
    periods = with_lead(
        deduped,
        "valid_to",
        "valid_from",
        key="phone_number",
        order=["valid_from", "update_id"],
    )
    is_current = F.col("valid_to").isNull() & ~F.col("is_deleted")
    return periods.withColumns(
        {"is_current": is_current, CLOSED_IN: dates.month_start(F.col("valid_to"))}
    )


def start_contract_history(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``contract_history``. A late update also corrects the preceding version."""

    def process_batch(batch: DataFrame) -> list[Output]:
        if HISTORY_TABLE in store:
            return [_merge_history(store, materialize(batch, "updates"))]
        return [
            store.write(HISTORY_TABLE, contract_history(batch), partition_by=CLOSED_IN)
        ]

    versions = updates.withColumnRenamed("updated_at", "valid_from").select(
        *_VERSION_COLUMNS
    )
    return publish_batches("history", versions, store, process_batch, interval)


def _merge_history(store: Store, versions: DataFrame) -> Output:
    """Recompute the validity periods of the updated phones and write only the changed rows.

    Partitions for months before the earliest update are pruned.
    """
    months = get_partition_names(versions, dates.month_start(F.col("valid_from")))
    partitions = [
        partition
        for partition in store[HISTORY_TABLE].all_folders
        if any(partition == NULL_PARTITION or partition >= month for month in months)
    ]
    history = store.scan(store[HISTORY_TABLE].only(partitions))
    phones = versions.select("phone_number").distinct()
    old = materialize(
        sparse_lookup(history, phones, ["phone_number"], "left_semi"), "periods"
    )
    new = materialize(
        contract_history(versions.union(old.select(*_VERSION_COLUMNS))), "periods"
    )
    changes = store.write_changes(
        HISTORY_TABLE,
        new.subtract(old),
        ["update_id"],
        CLOSED_IN,
        removed=old.subtract(new),
    )
    return store.extended(changes)
