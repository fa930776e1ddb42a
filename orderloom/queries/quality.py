"""Data quality checks for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.bronze import quarantine_invalid_orders
from orderloom.plans import quality
from orderloom.sources.feeds import read_feeds, read_input
from orderloom.sources.warehouse import Warehouse


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four feeds: missing and distinct counts, string length and numeric range."""
    feeds = read_feeds(spark, data_dir)._asdict()
    return quality.column_profile({f"feed_{name}": df for name, df in feeds.items()})


def order_rule_violations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine raw order rows that fail validation, and count violations per order and rule."""
    warehouse = warehouse or Warehouse.fresh(spark)
    invalid_df = quarantine_invalid_orders(
        read_input(spark, data_dir, "feed_orders"), warehouse
    )
    return quality.violations_per_order(invalid_df)


def silver_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw orders with Silver by counting rows dropped, superseded, orphaned or duplicated by joins."""
    return quality.row_reconciliation(read_feeds(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to missing customer, product and order IDs, which cause orders or returns to be dropped."""
    return quality.orphan_ids(read_feeds(spark, data_dir))


def repairable_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders dropped from Silver due to case or whitespace mismatches in an ID, with the corrected IDs."""
    return quality.repairable_orders(read_feeds(spark, data_dir))


def repeated_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer and product IDs and the orders affected by the resulting join fan-out."""
    return quality.duplicate_keys(read_feeds(spark, data_dir))
