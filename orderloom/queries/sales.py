"""Revenue queries by time, geography and discount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_decimals_to_double
from orderloom.plans import sales
from orderloom.plans.enrichment import filter_dated_orders
from orderloom.queries.inputs import silver_rows


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with trailing sums over 7 and 30 calendar days, sorted by ascending date."""
    return cast_decimals_to_double(
        sales.trailing_revenue(silver_rows(spark, data_dir)).orderBy("order_date")
    )


def rolling_observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with a trailing sum over the last seven days that had orders."""
    return cast_decimals_to_double(
        sales.trading_day_revenue(silver_rows(spark, data_dir))
    )


def product_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per product with trailing sums over 7 and 30 calendar days."""
    return cast_decimals_to_double(
        sales.trailing_revenue(
            filter_dated_orders(silver_rows(spark, data_dir)), ["product_id"]
        )
    )


def category_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily revenue with its previous four weeks and flag anomalies."""
    return cast_decimals_to_double(
        sales.revenue_anomalies(sales.daily_sales(silver_rows(spark, data_dir)))
    )


def geo_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers and revenue by city, state and country, with a grand total."""
    return cast_decimals_to_double(sales.geo_rollup(silver_rows(spark, data_dir)))


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discount cost, units and returns per category and discount band."""
    return cast_decimals_to_double(sales.discount_bands(silver_rows(spark, data_dir)))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, product mix and discount effects."""
    return cast_decimals_to_double(sales.revenue_bridge(silver_rows(spark, data_dir)))
