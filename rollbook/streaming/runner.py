"""Apply each micro-batch of a stream to a store exactly once.

State is kept in the committed tables rather than Spark's state store, so other jobs can read it.
There is no watermark: a snapshot that arrives months late is still valid input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.frames import create_arrow_dataframe
from rollbook.storage.store import Transaction, Store

BatchHandler = Callable[[Store, Transaction, DataFrame], None]


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler that reads its batch multiple times so the batch is cached while it runs."""

    def wrapper(store: Store, transaction: Transaction, batch_df: DataFrame) -> None:
        batch_df.persist().count()
        try:
            handler(store, transaction, batch_df)
            transaction.wait()
        finally:
            batch_df.unpersist()

    return wrapper


def apply_batch(
    store: Store, name: str, handler: BatchHandler, batch_df: DataFrame, batch_id: int
) -> None:
    """Commit a batch's writes atomically with its batch ID, skipping replayed batches."""
    query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    last_commit = store.mark(name) or {"query": query_id, "batch": -1}
    if last_commit["query"] != query_id:
        raise RuntimeError(
            f"{store.root} was fed from another checkpoint; input would be doubled"
        )
    if batch_id > last_commit["batch"]:
        with store.change() as transaction:
            handler(store, transaction, batch_df)
            transaction.set_mark(name, {"query": query_id, "batch": batch_id})


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start streaming to a store, triggered at interval ``every`` or else by ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: apply_batch(
                store, name, handler, batch_df, batch_id
            )
        )
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def process_available(
    stream_df: DataFrame, store: Store, name: str, handler: BatchHandler
) -> None:
    """Process all available input, creating empty tables if there has never been any."""
    start(stream_df, store, name, handler).awaitTermination()
    if store.mark(name) is None:
        with store.change() as transaction:
            handler(
                store,
                transaction,
                create_arrow_dataframe(store.spark, [], stream_df.schema),
            )
