"""Customer value and loyalty queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_decimals_to_double
from orderloom.plans import customers, loyalty
from orderloom.queries.inputs import silver_rows
from orderloom.sources.feeds import read_input


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by lifetime value, in descending order."""
    return cast_decimals_to_double(
        customers.top_customers(silver_rows(spark, data_dir))
    )


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated order with the customer's previous order date and the gap in days."""
    return customers.purchase_gaps(silver_rows(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(customers.rfm_scores(silver_rows(spark, data_dir)))


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signup-to-purchase conversion and time to first order per signup month."""
    return customers.signup_conversion(
        silver_rows(spark, data_dir), read_input(spark, data_dir, "feed_customers")
    )


def loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four equal-sized tiers by lifetime spend."""
    return cast_decimals_to_double(loyalty.loyalty_tiers(silver_rows(spark, data_dir)))


def loyalty_tier_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five customers from each loyalty tier."""
    return loyalty.tier_examples(loyalty_tiers(spark, data_dir))


def loyalty_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year customer migration between loyalty tiers."""
    return loyalty.tier_migration(silver_rows(spark, data_dir))


def abc_by_loyalty_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product ABC class and customer loyalty tier."""
    return cast_decimals_to_double(loyalty.class_by_tier(silver_rows(spark, data_dir)))
