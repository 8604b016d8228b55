"""Run streaming queries with the ``availableNow`` trigger and idempotent sinks."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import SMALL_TASK_CONF, default_settings, shuffle_partitions
from shelfline.sources.table import Table
from shelfline.sources.warehouse import Warehouse

# State grows with the number of orders, so store it on disk in RocksDB rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    # Without this, an executor retains the write buffers of every partition it has processed.
    "spark.sql.streaming.stateStore.unloadOnCommit": True,
}
# A task holds all of its partition's keys for the current micro-batch, at about 1 KB per key.
ROWS_PER_STATE_PARTITION = 250_000


def configure_state_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes state partitions for a backlog of ``row_count`` rows.

    Only affects new queries; a query resumed from a checkpoint keeps its original partition count.
    """
    return shuffle_partitions(spark, math.ceil(row_count / ROWS_PER_STATE_PARTITION))


def run_stream(
    rows: DataFrame,
    sink: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    name: str,
    *,
    computed_by: Table | None = None,
    mode: str = "update",
) -> None:
    """Process all available input with ``sink(batch_df, tag)``, then stop.

    The next call resumes from the checkpoint. The sink must tag each write: a batch replayed after
    a failure has the same tag, so writes that were already committed are skipped.

    Spark updates its state store only if the batch is evaluated. Pass the table whose write triggers
    that evaluation as ``computed_by``, so the batch is still evaluated when the write is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if computed_by and computed_by.has(tag):
            batch_df.write.format("noop").mode("append").save()
        sink(batch_df, tag)

    spark = warehouse.spark
    # State partitions are never coalesced or split at runtime. Default to one per core.
    num_cores = spark.sparkContext.defaultParallelism
    stream_conf = STATE_STORE_CONF | {"spark.sql.shuffle.partitions": num_cores}
    writer = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with default_settings(spark, SMALL_TASK_CONF):
        with default_settings(spark, stream_conf):
            query = writer.start(checkpointLocation=warehouse.path("checkpoints", name))
        try:
            query.awaitTermination()
        finally:
            query.stop()
