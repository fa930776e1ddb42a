"""Exactly-once streaming sinks for warehouse tables.

A query's checkpoint is stored in its table's directory. Restarting on the same warehouse resumes the query,
and replacing the table resets it. With ``available_now``, the query stops after processing all available data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.runtime import filesystem
from orderloom.runtime.scratch import staged
from orderloom.runtime.sizing import shuffle_partitions
from orderloom.sources.warehouse import Warehouse

# No job drops late rows, so state grows with the number of keys. Use RocksDB to keep it on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# While aggregating, each task holds the batch's keys for its state partition in memory.
KEYS_PER_STATE_PARTITION = 1_000_000


@contextmanager
def state_sized_for(spark: SparkSession, keys: int) -> Iterator[None]:
    """Set enough state partitions for ``keys`` keys in queries started in this block. Resumed queries keep their count."""
    original_partitions = shuffle_partitions(spark)
    spark.conf.set(
        "spark.sql.shuffle.partitions",
        max(original_partitions, math.ceil(keys / KEYS_PER_STATE_PARTITION)),
    )
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def checkpoint_location(warehouse: Warehouse, table: str) -> str:
    """Return the checkpoint directory of the query that writes to ``table``."""
    return f"{warehouse.folder_of(table)}/_checkpoint"


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, table: str, available_now: bool
) -> StreamingQuery:
    conf = warehouse.spark.conf
    writer = writer.option("checkpointLocation", checkpoint_location(warehouse, table))
    # A query copies the session config on start, so set the defaults temporarily. User settings take precedence.
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def append_to_table(
    stream: DataFrame, warehouse: Warehouse, table: str, available_now: bool
) -> StreamingQuery:
    """Append a stream to a table. Readers see only the files of committed batches."""
    has_checkpoint = filesystem.exists(
        warehouse.spark, checkpoint_location(warehouse, table)
    )
    if (
        not has_checkpoint
        and warehouse.has(table)
        and not warehouse.read(table).isEmpty()
    ):
        raise ValueError(
            f"{warehouse.name_of(table)} has rows from a batch job, which a stream would hide"
        )
    warehouse.ensure(table, stream.schema)
    writer = stream.writeStream.format(warehouse.table_format).option(
        "path", warehouse.folder_of(table)
    )
    return _start_query(writer, warehouse, table, available_now)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    available_now: bool,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its id. It must be idempotent, as failed batches are replayed."""
    return _start_query(
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        warehouse,
        table,
        available_now,
    )


def update_table(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    upsert: Callable[[DataFrame], None],
    available_now: bool,
) -> StreamingQuery:
    """Call ``upsert`` with the aggregate rows updated by each micro-batch, materialized to avoid recomputation."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df) as staged_df:
            upsert(staged_df)

    return for_each_batch(aggregated_df, warehouse, table, write_batch, available_now)
