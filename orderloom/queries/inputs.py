"""Shared input DataFrames for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.enrichment import enriched_orders
from orderloom.sources.feeds import read_feeds, read_input

JSON_FEED = "orders_json"


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the feeds in ``data_dir``. It is not materialized, so each query prunes unused columns."""
    return enriched_orders(read_feeds(spark, data_dir))


def read_csv_lines(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the archived lines of the CSV landing files for the given feeds (all feeds by default)."""
    lines_df = read_input(spark, data_dir, "landing_csv")
    return lines_df.filter(F.col("feed").isin(*feeds)) if feeds else lines_df


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the JSON landing files."""
    return read_input(spark, data_dir, "landing_json").withColumn(
        "feed", F.lit(JSON_FEED)
    )
