"""Approximate queries with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import estimates
from orderloom.queries.inputs import silver_rows
from orderloom.sources.feeds import read_input
from orderloom.sources.warehouse import Warehouse


def approx_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median discount and four other quantiles, within a rank error of 1%."""
    return estimates.discount_quantiles(read_input(spark, data_dir, "feed_orders"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and upper-tail order value quantiles per month and category."""
    return estimates.order_value_quantiles(silver_rows(spark, data_dir))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per category from stored ``daily_buyer_sketches`` only."""
    warehouse = warehouse or Warehouse.fresh(spark)
    sketches = warehouse.replace(
        "daily_buyer_sketches",
        estimates.daily_buyer_sketches(silver_rows(spark, data_dir)),
    )
    return estimates.buyers_by_period(sketches)


def approx_loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive loyalty tiers from approximate spend thresholds, which can be applied to individual customers."""
    return estimates.threshold_tiers(silver_rows(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: order, customer and product ids that each account for at least 0.1% of order feed rows."""
    return estimates.heavy_hitters(
        read_input(spark, data_dir, "feed_orders"),
        ["order_id", "customer_id", "product_id"],
    )
