"""Customer profile queries: updates, change history and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_decimals_to_double
from orderloom.jobs import customers
from orderloom.plans import identity, profiles
from orderloom.queries.inputs import silver_rows
from orderloom.sources.feeds import read_feeds, read_input
from orderloom.sources.warehouse import Warehouse


def customer_master_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert all profile updates into the customer master table and return one current row per customer."""
    warehouse = warehouse or Warehouse.fresh(spark)
    customers.load_master(read_input(spark, data_dir, "feed_customers"), warehouse)
    customers.upsert_edits(read_input(spark, data_dir, "customer_updates"), warehouse)
    return customers.read_master(warehouse)


def customer_segment_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each customer's segment history with validity periods (SCD Type 2)."""
    warehouse = warehouse or Warehouse.fresh(spark)
    customers_df = read_input(spark, data_dir, "feed_customers")
    updates_df = read_input(spark, data_dir, "customer_updates")
    return warehouse.replace(
        "customer_segment_history", profiles.segment_history(customers_df, updates_df)
    )


def revenue_by_segment_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by customer segment as of the order time."""
    customers_df = read_input(spark, data_dir, "feed_customers")
    updates_df = read_input(spark, data_dir, "customer_updates")
    return cast_decimals_to_double(
        profiles.revenue_by_segment_at_order_time(
            silver_rows(spark, data_dir), customers_df, updates_df
        )
    )


def late_customer_recovery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine orphan orders, release those matching a late-arriving customer, and return every orphan's status."""
    warehouse = warehouse or Warehouse.fresh(spark)
    feeds = read_feeds(spark, data_dir)
    customers.park_orphan_orders(feeds.orders, feeds.customers, warehouse)
    customers.release_orders(read_input(spark, data_dir, "customer_updates"), warehouse)
    return customers.get_recovery_status(warehouse)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts of the same buyer by transitive matches on email or on name and city."""
    return identity.identity_groups(read_input(spark, data_dir, "feed_customers"))
