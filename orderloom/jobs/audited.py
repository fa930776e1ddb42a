"""A refresh that publishes only clean records, and only after Bronze has passed its audit."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import TOTAL_TYPE
from orderloom.jobs import bronze, gold, medallion, silver
from orderloom.jobs.bronze import BRONZE_TABLES
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.landing import CORRUPT_RECORD
from orderloom.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_records"
AUDIT_TABLE = "publish_audit"
_AUDIT_SCHEMA = (
    "table_name string, rows_read bigint, rows_written bigint, corrupt_records_caught bigint, "
    f"revenue_total {TOTAL_TYPE}, status string"
)


def publish(landing: str, warehouse: Warehouse) -> DataFrame:
    """Load Bronze, quarantine corrupt records, and rebuild Silver and Gold from the clean records.

    If any feed's audit reports a warning, Silver and Gold are left unchanged. Returns the persisted
    audit report for all eight tables.
    """
    audits = run_concurrently(
        warehouse.spark,
        partial(bronze.load_landed_feed, landing, warehouse),
        BRONZE_TABLES,
    )
    corrupt_dfs = [
        warehouse.read(table)
        .select(F.lit(feed).alias("feed"), F.col(CORRUPT_RECORD).alias("raw_line"))
        .dropna()
        for feed, table in BRONZE_TABLES.items()
    ]
    warehouse.replace(QUARANTINE_TABLE, reduce(DataFrame.union, corrupt_dfs))
    if all(audit.status == "Success" for audit in audits):
        silver.build(bronze.read_bronze_feeds(warehouse, keep_corrupt=False), warehouse)
        gold.publish(warehouse, gold.CORE_TABLES)
    return warehouse.replace(
        AUDIT_TABLE,
        _build_audit_report(
            {audit.table_name: audit for audit in audits}, warehouse
        ).coalesce(1),
    )


def _build_audit_report(
    audits: dict[str, bronze.AuditRecord], warehouse: Warehouse
) -> DataFrame:
    metrics = dict.fromkeys(medallion.TABLES, (0, None))
    metrics |= {
        table: (count, revenue)
        for table, count, revenue in medallion.compute_table_metrics(
            warehouse
        ).collect()
    }
    rows = [
        (BRONZE_TABLES[feed], *counts, None, status)
        for feed, *counts, status in audits.values()
    ]
    input_counts = {
        silver.SILVER: audits["orders"].rows_written
        - audits["orders"].corrupt_records_caught
    }
    input_counts |= {
        table.name: metrics[silver.SILVER][0] for table in gold.CORE_TABLES
    }
    for table, rows_read in input_counts.items():
        rows_written, revenue = metrics[table]
        rows.append((table, rows_read, rows_written, 0, revenue, None))
    return create_local_df(warehouse.spark, rows, _AUDIT_SCHEMA)
