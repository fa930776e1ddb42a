"""Full refresh from landing files through Bronze and Silver to Gold.

Each completed table is recorded in ``refresh_log`` so that an interrupted refresh can be resumed.
"""

from __future__ import annotations

import logging
import threading
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import TOTAL_TYPE, decimal_sum
from orderloom.jobs import bronze, gold, silver
from orderloom.jobs.journal import Journal
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESH_LOG_TABLE = "refresh_log"

_FEED_BY_TABLE = {table: feed for feed, table in bronze.BRONZE_TABLES.items()}
_GOLD_TABLES_BY_NAME = {table.name: table for table in gold.CORE_TABLES}
LAYERS = (tuple(_FEED_BY_TABLE), (silver.SILVER,), tuple(_GOLD_TABLES_BY_NAME))
TABLES = tuple(table for layer in LAYERS for table in layer)
REVENUE_COLUMNS = {
    silver.SILVER: "order_revenue",
    gold.DAILY_SALES.name: "total_revenue",
    gold.CUSTOMER_ANALYTICS.name: "customer_lifetime_value",
    gold.PRODUCT_PERFORMANCE.name: "product_revenue",
}


def refresh(landing: str, warehouse: Warehouse, stop_after: str = TABLES[-1]) -> None:
    """Rebuild all ``TABLES`` from the CSV files in ``landing``, or only those up to ``stop_after``."""
    _run_layers(landing, warehouse, [], stop_after)


def resume(landing: str, warehouse: Warehouse) -> None:
    """Resume the last refresh, skipping completed tables."""
    _run_layers(landing, warehouse, get_completed_tables(warehouse), TABLES[-1])


def get_completed_tables(warehouse: Warehouse) -> list[bronze.AuditRecord]:
    """Return the log entries from the last refresh that are still valid.

    A table is complete if it is logged and intact, and all upstream layers are complete.
    """
    if not warehouse.has(REFRESH_LOG_TABLE):
        return []
    entries = {
        row.table_name: bronze.AuditRecord(*row)
        for row in warehouse.read(REFRESH_LOG_TABLE).collect()
    }
    completed = []
    for layer in LAYERS:
        valid_entries = [
            entries[table]
            for table in layer
            if table in entries and _is_intact(entries[table], warehouse)
        ]
        completed += valid_entries
        if len(valid_entries) < len(layer):
            break
    return completed


def _is_intact(entry: bronze.AuditRecord, warehouse: Warehouse) -> bool:
    """Check that the table exists with no data loss. Any delivery may add rows; only journaled ones may delete them."""
    table = entry.table_name
    if not warehouse.has(table):
        return False
    return (
        Journal(warehouse, table).is_active()
        or warehouse.read(table).count() >= entry.rows_written
    )


def build_refresh_report(warehouse: Warehouse) -> DataFrame:
    """Join the output of ``compute_table_metrics`` with the audit log of the last refresh."""
    return compute_table_metrics(warehouse).join(
        warehouse.read(REFRESH_LOG_TABLE).drop("rows_written"), "table_name", "left"
    )


def compute_table_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, total revenue of each existing table."""

    def summarize_table(table: str) -> DataFrame:
        revenue = (
            decimal_sum(REVENUE_COLUMNS[table])
            if table in REVENUE_COLUMNS
            else F.lit(None).cast(TOTAL_TYPE)
        )
        return warehouse.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            revenue.alias("revenue_total"),
        )

    return reduce(DataFrame.union, map(summarize_table, filter(warehouse.has, TABLES)))


def _build_table(table: str, landing: str, warehouse: Warehouse) -> bronze.AuditRecord:
    if table in _FEED_BY_TABLE:
        return bronze.load_landed_feed(
            landing, warehouse, _FEED_BY_TABLE[table]
        )._replace(table_name=table)
    if table == silver.SILVER:
        table_df = silver.build(bronze.read_bronze_feeds(warehouse), warehouse)
    else:
        table_df = _GOLD_TABLES_BY_NAME[table].build(
            warehouse.read(silver.SILVER), warehouse
        )
    return bronze.AuditRecord(table, None, table_df.count(), None, "Success")


def _run_layers(
    landing: str,
    warehouse: Warehouse,
    completed: list[bronze.AuditRecord],
    stop_after: str,
) -> None:
    spark = warehouse.spark
    log_lock = threading.Lock()
    pending_tables = set(TABLES[: TABLES.index(stop_after) + 1]) - {
        entry.table_name for entry in completed
    }

    def build_and_log(table: str) -> None:
        entry = _build_table(table, landing, warehouse)
        with log_lock:
            warehouse.append(
                REFRESH_LOG_TABLE, create_local_df(spark, [entry], bronze.AUDIT_SCHEMA)
            )
        log.info("stored %d rows in %s", entry.rows_written, table)

    warehouse.replace(
        REFRESH_LOG_TABLE, create_local_df(spark, completed, bronze.AUDIT_SCHEMA)
    )
    for layer in LAYERS:
        run_concurrently(
            spark, build_and_log, [table for table in layer if table in pending_tables]
        )
