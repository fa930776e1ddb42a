"""PII erasure queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_decimals_to_double
from orderloom.jobs import erasure, gold, silver
from orderloom.jobs.bronze import BRONZE_TABLES
from orderloom.jobs.deliveries import BRONZE_EDITS
from orderloom.sources.feeds import read_feeds, read_input
from orderloom.sources.warehouse import Warehouse


def customer_erasure(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply all erasure requests, then audit the data remaining for each customer in five warehouse tables."""
    warehouse = warehouse or Warehouse.fresh(spark)
    feeds = read_feeds(spark, data_dir)
    warehouse.replace(BRONZE_EDITS, read_input(spark, data_dir, "customer_updates"))
    silver.build(
        feeds._replace(
            customers=warehouse.replace(BRONZE_TABLES["customers"], feeds.customers)
        ),
        warehouse,
    )
    gold.publish(warehouse, [gold.CUSTOMER_ANALYTICS, gold.LOYALTY_TIERS])
    erasure.erase_pii(read_input(spark, data_dir, "erasure_requests"), warehouse)
    return cast_decimals_to_double(erasure.audit_remaining_pii(warehouse))
