"""Bronze layer: raw records ingested as-is with a fixed schema."""

from __future__ import annotations

from functools import partial, reduce
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import csv_field_count
from orderloom.operators.calendar import cumulative_window
from orderloom.operators.joins import join_dimension
from orderloom.plans.inspection import check_headers
from orderloom.plans.quality import with_rule_violations
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import materialize, create_local_df
from orderloom.sources.feeds import FEED_SCHEMAS, Feeds
from orderloom.sources.landing import (
    CORRUPT_RECORD,
    RawCsv,
    count_records,
    feed_path,
    hidden_files,
    read_typed,
)
from orderloom.sources.warehouse import Warehouse

BRONZE_TABLES = {feed: f"bronze_{feed}" for feed in FEED_SCHEMAS}
REJECTED_FILES_TABLE = "held_back_files"
AUDIT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, corrupt_records_caught bigint, status string"


class AuditRecord(NamedTuple):
    """Row counts and status of a table write. Read counts are set only for tables loaded from files."""

    table_name: str
    rows_read: int | None
    rows_written: int
    corrupt_records_caught: int | None
    status: str


def _write_and_audit(
    records: DataFrame,
    warehouse: Warehouse,
    feed: str,
    path: str,
    file_format: str = "csv",
    held_back: int = 0,
) -> AuditRecord:
    """Write a Bronze table and reconcile it with the source line count to detect rows lost in parsing or scanning."""
    spark = warehouse.spark

    def write_and_count() -> tuple[int, int]:
        bronze_df = warehouse.reload(BRONZE_TABLES[feed], records.drop("file_name"))
        return bronze_df.agg(F.count("*"), F.count(CORRUPT_RECORD)).first()

    def count_lines() -> int:
        return count_records(spark, path, file_format) - held_back

    (rows_written, corrupt_count), rows_read = run_concurrently(
        spark, call, [write_and_count, count_lines]
    )
    is_complete = not hidden_files(spark, path) and rows_read == rows_written
    return AuditRecord(
        feed,
        rows_read,
        rows_written,
        corrupt_count,
        "Success" if is_complete else "WARNING",
    )


def load_feed(
    path: str, warehouse: Warehouse, feed: str, file_format: str = "csv"
) -> AuditRecord:
    """Overwrite a feed's Bronze rows with all records in a file or directory, including malformed ones."""
    records = read_typed(warehouse.spark, path, FEED_SCHEMAS[feed], file_format)
    return _write_and_audit(records, warehouse, feed, path, file_format)


def _read_landing_records(landing: str, warehouse: Warehouse, feed: str) -> DataFrame:
    return read_typed(
        warehouse.spark, feed_path(warehouse.spark, landing, feed), FEED_SCHEMAS[feed]
    )


def load_landed_feed(landing: str, warehouse: Warehouse, feed: str) -> AuditRecord:
    """Run ``load_feed`` on the feed's path in the landing directory."""
    return load_feed(feed_path(warehouse.spark, landing, feed), warehouse, feed)


def load_feeds(landing: str, warehouse: Warehouse) -> DataFrame:
    """Load all four feeds from the landing directory and return one audit row per feed."""
    audits = run_concurrently(
        warehouse.spark, partial(load_landed_feed, landing, warehouse), FEED_SCHEMAS
    )
    return create_local_df(warehouse.spark, audits, AUDIT_SCHEMA)


def load_validated_feeds(landing: str, warehouse: Warehouse) -> DataFrame:
    """Like ``load_feeds``, but load only files whose header matches the feed's column names and order.

    Fields are mapped by position, so a file with shifted columns would silently load incorrect
    data. Rejected files are recorded in ``held_back_files`` and counted in the audit.
    """
    header_checks = check_headers(RawCsv(warehouse.spark, landing, list(FEED_SCHEMAS)))
    is_valid = F.col("verdict") == "ok"
    rejected_files = warehouse.replace(
        REJECTED_FILES_TABLE, header_checks.filter(~is_valid)
    )

    def load_valid_files(feed: str) -> AuditRecord:
        feed_rejects = rejected_files.filter(F.col("feed") == feed)
        records = _read_landing_records(landing, warehouse, feed)
        valid_df = join_dimension(
            records,
            feed_rejects.select("file_name"),
            ["file_name"],
            "anti",
            spread_by=records.columns,
        )
        rejected_count = feed_rejects.agg(F.zeroifnull(F.sum("record_count"))).first()[
            0
        ]
        return _write_and_audit(
            valid_df,
            warehouse,
            feed,
            feed_path(warehouse.spark, landing, feed),
            held_back=rejected_count,
        )

    audits = create_local_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, load_valid_files, FEED_SCHEMAS),
        AUDIT_SCHEMA,
    )
    rejection_stats = rejected_files.groupBy(F.col("feed").alias("table_name")).agg(
        F.count("*").alias("files_held_back"),
        F.sum("record_count").alias("records_held_back"),
    )
    return audits.join(rejection_stats, "table_name", "left").fillna(
        0, rejection_stats.columns[1:]
    )


def read_bronze_feeds(warehouse: Warehouse, keep_corrupt: bool = True) -> Feeds:
    """Read the four Bronze tables. By default, corrupt records are included with whichever fields were parsed."""

    def read_feed(feed: str) -> DataFrame:
        bronze_df = warehouse.read(BRONZE_TABLES[feed])
        return (
            bronze_df if keep_corrupt else bronze_df.filter(F.isnull(CORRUPT_RECORD))
        ).select(*FEED_SCHEMAS[feed].names)

    return Feeds(*map(read_feed, Feeds._fields))


def append_delivery(
    delivery: DataFrame, delivery_no: int, warehouse: Warehouse
) -> None:
    """Append a delivery to Bronze orders, skipping rows whose ``update_id`` already exists for that delivery.

    This is idempotent: replaying a delivery adds nothing, and retrying a partial one completes it.
    """
    table = BRONZE_TABLES["orders"]
    if (
        warehouse.has(table)
        and "delivery_no" in (existing_df := warehouse.read(table)).columns
    ):
        delivery = delivery.join(
            existing_df.filter(F.col("delivery_no") == delivery_no), "update_id", "anti"
        )
    if not delivery.isEmpty():
        warehouse.append(table, delivery)


def append_new_rows(
    rows: DataFrame, table: str, id_column: str, warehouse: Warehouse
) -> None:
    """Append rows whose unique ``id_column`` value is not yet in the table, scanning only files in their id range."""
    min_id, max_id = rows.agg(F.min(id_column), F.max(id_column)).first()
    if (
        warehouse.has(table)
        and id_column in (existing_df := warehouse.read(table)).columns
    ):
        rows = rows.join(
            existing_df.filter(F.col(id_column).between(min_id, max_id)),
            id_column,
            "anti",
        )
    if min_id is not None:
        warehouse.append(table, rows)


def append_order_files(records: DataFrame, warehouse: Warehouse) -> None:
    """Append records to Bronze orders, skipping those already ingested with the same ``file_name``."""
    table = BRONZE_TABLES["orders"]
    if "file_name" in (existing_df := warehouse.read(table)).columns:
        records = records.exceptAll(
            existing_df.filter(F.isnotnull("file_name")).select(*records.columns)
        )
    warehouse.append(table, records)


def count_rows_per_load(warehouse: Warehouse) -> DataFrame:
    """Count Bronze orders per delivery, with a running total. The initial load has a null ``delivery_no``."""
    orders = warehouse.read(BRONZE_TABLES["orders"])
    padded_orders = orders.withColumn("rows", F.lit(1)).unionByName(
        create_local_df(warehouse.spark, [(None, 0)], "delivery_no int, rows int"),
        allowMissingColumns=True,
    )
    load_counts = padded_orders.groupBy("delivery_no").agg(
        F.sum("rows").alias("rows_stored")
    )
    return load_counts.withColumn(
        "rows_so_far", F.sum("rows_stored").over(cumulative_window("delivery_no"))
    )


def quarantine_corrupt_records(landing: str, warehouse: Warehouse) -> DataFrame:
    """Write each feed's well-formed records to ``clean_<feed>`` and the rest to ``corrupt_records``.

    Returns the quarantined records with their source file, raw line and rejection reason.
    """

    def split_feed(feed: str) -> DataFrame:
        schema = FEED_SCHEMAS[feed]
        raw_line = F.col(CORRUPT_RECORD)
        records = materialize(_read_landing_records(landing, warehouse, feed))
        warehouse.replace(
            f"clean_{feed}", records.filter(raw_line.isNull()).select(*schema.names)
        )
        field_diff = csv_field_count(raw_line) - len(schema)
        reason = (
            F.when(field_diff < 0, "too_few_fields")
            .when(field_diff > 0, "too_many_fields")
            .otherwise("bad_number")
        )
        return records.filter(raw_line.isNotNull()).select(
            F.lit(feed).alias("feed"),
            "file_name",
            raw_line.alias("raw_line"),
            reason.alias("reason"),
        )

    corrupt_dfs = run_concurrently(warehouse.spark, split_feed, FEED_SCHEMAS)
    return warehouse.replace("corrupt_records", reduce(DataFrame.union, corrupt_dfs))


def quarantine_invalid_orders(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split raw orders into the ``valid_orders`` and ``invalid_orders`` tables.

    Returns the quarantined rows with their rule violations.
    """
    checked_df = with_rule_violations(orders)
    is_valid = F.size("broken_rules") == 0
    tables = {
        "invalid_orders": checked_df.filter(~is_valid),
        "valid_orders": checked_df.filter(is_valid).drop("broken_rules"),
    }
    invalid_df, _ = run_concurrently(
        warehouse.spark, lambda table: warehouse.replace(*table), tables.items()
    )
    return invalid_df
