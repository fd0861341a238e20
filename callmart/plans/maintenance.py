"""Incrementally update stored tables between builds with late-arriving calls and contract updates.

Both merges track the last message applied to each key and publish that state together with the table. This makes
them idempotent: messages may be duplicated, out of order or batched arbitrarily, and an interrupted merge can
safely be rerun.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.operators.frames import materialize
from callmart.operators.versions import latest_per_key, filter_newer_messages
from callmart.session import run_concurrently
from callmart.sources.store import (
    MAX_FOLDERS,
    Store,
    is_in_partitions,
    get_partition_names,
)
from callmart.warehouse import corrections, stored
from callmart.warehouse.dimensions import CONTRACT_COLUMNS
from callmart.warehouse.pricing import CALL_MONTH, FACT_TABLE, price_traffic
from callmart.warehouse.stored import APPLIED_DELIVERIES, DATE_TABLE

CONTRACTS_TABLE = "current_contracts"
APPLIED_UPDATES = "applied_updates"
UPDATE_ORDER = ["updated_at", "update_id"]


def apply_late_calls(
    store: Store, late_calls: DataFrame, customers: DataFrame, call_rates: DataFrame
) -> None:
    """Merge late and corrected calls into the fact table, so it matches a full rebuild from corrected sources.

    A correction can move a call to another month, so the whole fact table is scanned for the incoming IDs, without
    being shuffled. Only month partitions containing a match are rewritten; others just have a few files appended.
    """
    deliveries = _new_deliveries(store, late_calls)
    if deliveries.isEmpty():
        return
    affected, unaffected = corrections.split_by_delivered_ids(
        store.read(FACT_TABLE), deliveries
    )
    months = get_partition_names(affected, F.col(CALL_MONTH))

    corrected = price_traffic(
        corrections.corrected_traffic(affected, deliveries), customers, call_rates
    )
    records = (
        unaffected.filter(is_in_partitions(F.col(CALL_MONTH), months))
        .drop(CALL_MONTH)
        .unionByName(corrected)
    )
    applied_deliveries = deliveries.select("connection_id", *corrections.DELIVERY_ORDER)
    fact_output, applied_output = run_concurrently(
        store.spark,
        lambda: stored.write_fact(store, records),
        lambda: store.write_changes(
            APPLIED_DELIVERIES, applied_deliveries, ["connection_id"]
        ),
    )
    fact = store.extended(fact_output, replacing=months)
    call_times = affected.select("call_time").union(deliveries.select("call_time"))
    dimensions = (
        [stored.dates_after_changing(store, fact, call_times)]
        if DATE_TABLE in store
        else []
    )
    store.publish(fact, store.extended(applied_output), *dimensions)
    for table_name in (FACT_TABLE, APPLIED_DELIVERIES):
        store.compact(table_name, MAX_FOLDERS)


def pending_bill_adjustments(
    store: Store, late_calls: DataFrame, customers: DataFrame, call_rates: DataFrame
) -> DataFrame:
    """Return the bills that :func:`apply_late_calls` would change if run now, with the amount to charge or refund."""
    deliveries = _new_deliveries(store, late_calls)
    fact = store.read(FACT_TABLE)
    affected, _ = corrections.split_by_delivered_ids(fact, deliveries)
    changes = corrections.bill_changes(affected, deliveries, customers, call_rates)
    return corrections.restate_bills(
        corrections.prefilter_changed_bill_rows(changes, fact), changes
    )


def load_contracts(store: Store, contracts: DataFrame) -> None:
    """Load current contracts from an export with one row per phone number, and reset the applied-update state."""
    initial_contracts = contracts.select(
        *CONTRACT_COLUMNS, F.lit(None).cast("long").alias("last_update_id")
    )
    store.publish(
        store.write(CONTRACTS_TABLE, initial_contracts), withdraw=[APPLIED_UPDATES]
    )


def apply_contract_updates(store: Store, updates: DataFrame) -> None:
    """Upsert or delete stored contracts using the latest update for each phone number."""
    changes = _get_unapplied_messages(
        store, APPLIED_UPDATES, updates, "phone_number", UPDATE_ORDER
    )
    if changes.isEmpty():
        return
    unchanged = store.read(CONTRACTS_TABLE).join(changes, "phone_number", "left_anti")
    upserts = changes.filter(~F.col("is_deleted")).select(
        *CONTRACT_COLUMNS, F.col("update_id").alias("last_update_id")
    )
    outputs = run_concurrently(
        store.spark,
        lambda: store.write(CONTRACTS_TABLE, unchanged.unionByName(upserts)),
        lambda: store.upserted(
            APPLIED_UPDATES,
            changes.select("phone_number", *UPDATE_ORDER),
            ["phone_number"],
        ),
    )
    store.publish(*outputs)


def _new_deliveries(store: Store, late_calls: DataFrame) -> DataFrame:
    return _get_unapplied_messages(
        store,
        APPLIED_DELIVERIES,
        late_calls,
        "connection_id",
        corrections.DELIVERY_ORDER,
    )


def _get_unapplied_messages(
    store: Store,
    applied_table: str,
    messages: DataFrame,
    key: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the latest message per key, unless it or a newer one has already been applied."""
    latest = materialize(latest_per_key(messages, [key], order_cols), "messages")
    if applied_table not in store:
        return latest
    return materialize(
        filter_newer_messages(latest, store.read(applied_table), key, order_cols),
        "new-messages",
    )
