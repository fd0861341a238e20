"""Streaming classification, deduplication and pricing of call records."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmart.operators.frames import materialize
from callmart.operators.joins import fits_broadcast, split_by_keys
from callmart.session import run_concurrently
from callmart.sources.call_files import REJECTED_LINES, accepted_and_rejected
from callmart.sources.store import NULL_PARTITION, Output, Store
from callmart.streaming.sink import publish_batches
from callmart.warehouse import stored
from callmart.warehouse.pricing import FACT_TABLE, call_month, price_traffic
from callmart.warehouse.records import FEED_COUNTS, RECORD_COLUMNS, normalize_feed
from callmart.warehouse.stored import APPLIED_DELIVERIES, DATE_TABLE


@dataclass(frozen=True)
class RatedBatch:
    """Result of rating a batch: its ``new_records``, a superset of its ``callers``, and the ``tables`` to publish."""

    new_records: Output
    callers: DataFrame
    tables: list[Output]


@dataclass(frozen=True)
class Rater:
    """Merges traffic into a store's new or existing fact table. ``customers`` has one row per phone."""

    store: Store
    customers: DataFrame
    call_rates: DataFrame

    @classmethod
    def of_warehouse(cls, warehouse: Store) -> Rater:
        """Create a rater from the customers and tariffs that a warehouse was built with."""
        return cls(warehouse, warehouse.read("customers"), warehouse.read("call_rates"))

    def rate(self, traffic: DataFrame) -> RatedBatch:
        """Write the changes that make the fact table and any date dimension match a rebuild including ``traffic``.

        ``traffic`` is read several times rather than materialized, so it should be a plain scan.
        """
        store, callers = self.store, self.customers
        if not fits_broadcast(callers):
            phones = materialize(
                traffic.select("phone_number").distinct(), "batch-phones"
            )
            callers = materialize(
                split_by_keys(callers, phones, ["phone_number"])[0], "callers"
            )
        priced = price_traffic(self._uncorrected(traffic), callers, self.call_rates)
        if FACT_TABLE not in store:
            initial_records = stored.write_fact(store, priced)
            return RatedBatch(initial_records, callers, [initial_records])

        compared = self._with_stored_counts(materialize(priced, "priced-batch"))
        is_new = F.col("stored").isNull()
        updated_counts = {
            name: F.col(name) + F.col("stored")[name] for name in FEED_COUNTS.values()
        }
        new_records, updates = run_concurrently(
            store.spark,
            lambda: stored.write_fact(store, compared.filter(is_new)),
            lambda: stored.write_fact_changes(
                store, compared.filter(~is_new).withColumns(updated_counts)
            ),
        )
        dimensions = (
            [stored.dates_after_adding(store, new_records)]
            if DATE_TABLE in store
            else []
        )
        return RatedBatch(
            new_records,
            callers,
            [store.extended(new_records).plus(updates), *dimensions],
        )

    def _uncorrected(self, traffic: DataFrame) -> DataFrame:
        """Filter out calls that are superseded by a previously applied late delivery."""
        if APPLIED_DELIVERIES not in self.store:
            return traffic
        deliveries, _ = split_by_keys(
            self.store.read(APPLIED_DELIVERIES), traffic, ["connection_id"]
        )
        superseded_keys = deliveries.select(
            "connection_id", F.lit("calls").alias("source")
        )
        return materialize(
            traffic.join(superseded_keys, ["connection_id", "source"], "left_anti"),
            "batch",
        )

    def _with_stored_counts(self, priced: DataFrame) -> DataFrame:
        """Add a ``stored`` struct with each record's feed counts in the fact table, or null for new records."""
        join_key = F.struct(*RECORD_COLUMNS).alias("record")
        candidates, _ = split_by_keys(
            self._stored_around(priced), priced, ["connection_id"]
        )
        counts = candidates.select(
            join_key, F.struct(*FEED_COUNTS.values()).alias("stored")
        )
        return materialize(
            priced.select("*", join_key).join(counts, "record", "left").drop("record"),
            "compared-batch",
        )

    def _stored_around(self, records: DataFrame) -> DataFrame:
        """Scan the fact table within the ``call_time`` range of ``records`` in each month, skipping other files."""
        call_time = F.col("call_time")
        min_max = (agg_fn(call_time).cast("string") for agg_fn in (F.min, F.max))
        spans = (
            records.groupBy(
                F.coalesce(call_month().cast("string"), F.lit(NULL_PARTITION))
            )
            .agg(*min_max)
            .collect()
        )

        def is_in_range(start: str | None, end: str | None) -> Column:
            bounds = (F.lit(bound).cast("timestamp_ntz") for bound in (start, end))
            return call_time.between(*bounds) if start else call_time.isNull()

        pruned_fact = self.store.scan(
            self.store[FACT_TABLE].only([month for month, _, _ in spans])
        )
        return pruned_fact.filter(
            reduce(lambda acc, span: acc | is_in_range(*span[1:]), spans, F.lit(False))
        )


def start_call_rating(
    traffic: DataFrame, rater: Rater, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains one priced row per record in ``call_fact``, handling late and duplicate rows."""
    return publish_batches(
        "rating", traffic, rater.store, lambda batch: rater.rate(batch).tables, interval
    )


def start_call_file_rating(
    lines: DataFrame, rater: Rater, interval: str | None = None
) -> StreamingQuery:
    """Like :func:`start_call_rating`, for the raw lines of call files. Malformed lines go to ``rejected_lines``."""
    store = rater.store

    def process_batch(batch: DataFrame) -> list[Output]:
        accepted, rejected = accepted_and_rejected(batch)
        quarantined = store.write_changes(
            REJECTED_LINES, rejected.distinct(), ["file_name", "line_no"]
        )
        return [
            *rater.rate(normalize_feed(accepted, "calls")).tables,
            store.extended(quarantined),
        ]

    return publish_batches("call-files", lines, store, process_batch, interval)
