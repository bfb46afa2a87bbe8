"""Apply each streaming micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groupmix.sources.store import Store, Version

BatchHandler = Callable[[DataFrame, Store, Version], None]


def start_stream(
    stream: DataFrame, store: Store, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and the version to write it to.

    Batch ``n`` is committed as version ``n + 1``. A batch replayed after a restart is skipped if
    its version is already committed; an interrupted batch leaves no committed data.

    With a trigger ``interval`` such as ``"10 minutes"`` the query keeps running. Without one it
    processes the available data and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        target_store = Store(batch.sparkSession, store.folder)
        current_version = target_store.current()
        n_committed = current_version.number if current_version else 0
        if n_committed == batch_id:
            with target_store.new_version() as version:
                handler(batch, target_store, version)
        elif n_committed != batch_id + 1:
            raise RuntimeError(
                f"Batch {batch_id} cannot follow version {n_committed} of the store"
            )

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.folder}/progress").start()
