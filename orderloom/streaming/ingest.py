"""Ingest order files and messages, and monitor late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.functions.dates import month_start, parse_date
from orderloom.jobs.bronze import BRONZE_TABLES
from orderloom.plans.cleansing import has_keys
from orderloom.sources.feeds import FEED_SCHEMAS, ORDERS
from orderloom.sources.landing import CORRUPT_RECORD, stream_typed
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.sinks import append_to_table, for_each_batch, update_table

MESSAGES_TABLE = "order_messages"
BATCH_NO_COLUMN = "batch_no"
ARRIVALS_TABLE = "hourly_arrivals"


def ingest_files(
    directory: str,
    warehouse: Warehouse,
    feed: str = "orders",
    file_format: str = "csv",
    available_now: bool = False,
) -> StreamingQuery:
    """Append the records of each new file under ``directory`` to the feed's Bronze table exactly once."""
    records = stream_typed(warehouse.spark, directory, FEED_SCHEMAS[feed], file_format)
    return append_to_table(records, warehouse, BRONZE_TABLES[feed], available_now)


def ingested_order_files(warehouse: Warehouse) -> DataFrame:
    """Return the total, corrupt and missing-key row counts for each ingested order file."""
    return (
        warehouse.read(BRONZE_TABLES["orders"])
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows_stored"),
            F.count(CORRUPT_RECORD).alias("corrupt_rows"),
            F.count_if(~has_keys()).alias("missing_key_rows"),
        )
    )


def deduplicate_messages(
    updates: DataFrame, warehouse: Warehouse, available_now: bool = False
) -> StreamingQuery:
    """Write each distinct order message to ``order_messages`` once, no matter how late a duplicate arrives.

    ``dropDuplicates`` would shuffle a burst of duplicates to one task, whereas partial aggregation combines
    them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, even on replay.
    A message is therefore new as long as all its rows have the same timestamp.
    """
    messages = (
        updates.withColumn("batch_time", F.current_timestamp())
        .groupBy(*ORDERS.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def write_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.overwrite_partitions(
            MESSAGES_TABLE,
            batch_df.filter("is_new").withColumn(BATCH_NO_COLUMN, F.lit(batch_id)),
        )

    warehouse.ensure(
        MESSAGES_TABLE,
        StructType(list(ORDERS)).add(BATCH_NO_COLUMN, "long"),
        [BATCH_NO_COLUMN],
    )
    return for_each_batch(
        messages, warehouse, MESSAGES_TABLE, write_new_messages, available_now
    )


def read_order_messages(warehouse: Warehouse) -> DataFrame:
    """Read the messages written by ``deduplicate_messages``."""
    return warehouse.read(MESSAGES_TABLE).drop(BATCH_NO_COLUMN)


def monitor_lateness(
    updates: DataFrame, warehouse: Warehouse, available_now: bool = False
) -> StreamingQuery:
    """Maintain ``hourly_arrivals``: rows received per hour and how many were ordered on earlier days or months."""
    received_day = F.col("received_day")
    order_day = F.col("order_day")
    # Build the hour from its components, because truncating a timestamp would depend on the session time zone.
    hour_parts = [
        F.year(received_day),
        F.month(received_day),
        F.day(received_day),
        F.hour("received_at"),
        F.lit(0),
        F.lit(0),
    ]
    hourly_metrics = (
        updates.withColumns(
            {
                "received_day": F.col("received_at").cast("date"),
                "order_day": parse_date("order_date"),
            }
        )
        .groupBy(
            F.make_timestamp_ntz(*hour_parts).alias("hour_start"),
            month_start(received_day).alias("received_month"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(order_day.isNull()).alias("undated_rows"),
            F.count_if(order_day < received_day).alias("late_rows"),
            F.count_if(order_day < month_start(received_day)).alias(
                "earlier_month_rows"
            ),
            F.max(F.datediff(received_day, order_day)).alias("max_lag_days"),
        )
    )
    warehouse.ensure(ARRIVALS_TABLE, hourly_metrics.schema, ["received_month"])
    return update_table(
        hourly_metrics,
        warehouse,
        ARRIVALS_TABLE,
        lambda df: warehouse.merge(ARRIVALS_TABLE, df, ["hour_start"]),
        available_now,
    )


def read_hourly_arrivals(warehouse: Warehouse) -> DataFrame:
    """Read the hourly metrics written by ``monitor_lateness``."""
    return warehouse.read(ARRIVALS_TABLE).drop("received_month")
