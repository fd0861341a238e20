"""Exactly-once sink that publishes micro-batches to a store."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from callmart.sources import files
from callmart.sources.store import MAX_FOLDERS, Output, Store


def publish_batches(
    job: str,
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], Sequence[Output]],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that publishes the tables written by ``process_batch`` for each micro-batch.

    The batch ID is committed atomically with the tables, so a batch that Spark replays after a restart is
    either reprocessed against the unchanged tables or skipped as already committed. Partitions with too many
    folders are compacted between batches, so the manifest does not grow with the number of batches.

    With an ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Otherwise, it processes the
    available data and terminates.
    """
    checkpoint = f"{store.root}/_checkpoints/{job}-{store.notes.get('built_in', 0)}"
    if store.notes.get("stream") and (
        store.notes["stream"] != job or not files.list_names(store.spark, checkpoint)
    ):
        raise ValueError(
            f"{store.root} can only be continued by stream {store.notes['stream']}, from its checkpoint."
        )

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch_id", -1):
            tables = process_batch(batch)
            store.publish(*tables, stream=job, batch_id=batch_id)
            for table in tables:
                store.compact(table.name, MAX_FOLDERS)
        else:
            # Upstream stateful operators commit their state only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(publish)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()
