"""Bronze ingestion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import bronze
from orderloom.jobs.bronze import BRONZE_TABLES
from orderloom.jobs.incremental import split_deliveries
from orderloom.queries.inputs import JSON_FEED, read_csv_lines, read_json_lines
from orderloom.sources.feeds import FEED_SCHEMAS, read_input
from orderloom.sources.line_archive import unpack
from orderloom.sources.warehouse import Warehouse


def bronze_orders_typed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the order CSV files into a Bronze table, preserving the raw text of malformed lines."""
    warehouse = warehouse or Warehouse.fresh(spark)
    landing_dir = unpack(read_csv_lines(spark, data_dir, "orders"))
    bronze.load_feed(f"{landing_dir}/orders", warehouse, "orders")
    return warehouse.read(BRONZE_TABLES["orders"])


def bronze_json_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the JSON Lines order files into a Bronze table, preserving the raw text of malformed lines."""
    warehouse = warehouse or Warehouse.fresh(spark)
    landing_dir = unpack(read_json_lines(spark, data_dir))
    bronze.load_feed(f"{landing_dir}/{JSON_FEED}", warehouse, "orders", "json")
    return warehouse.read(BRONZE_TABLES["orders"])


def bronze_ingest_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all four CSV feeds, and report the read, written and corrupt row counts for each."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return bronze.load_feeds(
        unpack(read_csv_lines(spark, data_dir, *FEED_SCHEMAS)), warehouse
    )


def bronze_checked_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load only the CSV files with valid headers, and report what was loaded and rejected per feed."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return bronze.load_validated_feeds(
        unpack(read_csv_lines(spark, data_dir, *FEED_SCHEMAS)), warehouse
    )


def bronze_corrupt_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine malformed records from all four feeds, with source file and reason, for correction upstream."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return bronze.quarantine_corrupt_records(
        unpack(read_csv_lines(spark, data_dir, *FEED_SCHEMAS)), warehouse
    )


def bronze_append_deliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load deliveries into an append-only order table, replay the last one, and return row counts per load."""
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.replace(
        BRONZE_TABLES["orders"], read_input(spark, data_dir, "feed_orders")
    )
    deliveries = split_deliveries(read_input(spark, data_dir, "order_updates"))
    for delivery_no, delivery in deliveries + deliveries[-1:]:
        bronze.append_delivery(delivery, delivery_no, warehouse)
    return bronze.count_rows_per_load(warehouse)


def bronze_reload_merge_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the product table from an export with different columns, replacing the rows and merging the schemas."""
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.replace(
        BRONZE_TABLES["products"], read_input(spark, data_dir, "feed_products")
    )
    return warehouse.reload(
        BRONZE_TABLES["products"], read_input(spark, data_dir, "product_reload")
    )
