"""Prediction queries. Each writes its holdout evaluation metrics to a table with the suffix ``_quality``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_decimals_to_double
from orderloom.models import (
    customer_outlook,
    demand,
    recommendations,
    return_risk,
    segments,
)
from orderloom.queries.inputs import silver_rows
from orderloom.sources.warehouse import Warehouse


def return_risk_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the return risk of each order in the last 90 days, training on earlier orders."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return return_risk.score_recent_orders(silver_rows(spark, data_dir), warehouse)


def churn_risk_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score each customer's risk of churn (no orders in the last 90 days), training on earlier orders."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return customer_outlook.churn_risk(silver_rows(spark, data_dir), warehouse)


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast each customer's spend for the last 90 days from earlier orders."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return cast_decimals_to_double(
        customer_outlook.spend_forecast(silver_rows(spark, data_dir), warehouse)
    )


def customer_behavior_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend. Save the cluster sizes and centroids."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return cast_decimals_to_double(
        segments.cluster_customers(silver_rows(spark, data_dir), warehouse)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recommend five products that each customer has not purchased, training on orders before the last 90 days."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return recommendations.recommend_and_test(silver_rows(spark, data_dir), warehouse)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast each category's daily order count for the last four weeks from earlier orders."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return demand.forecast_and_test(silver_rows(spark, data_dir), warehouse)
