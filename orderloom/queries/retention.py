"""Cohort, retention, churn and reactivation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_decimals_to_double
from orderloom.jobs.gold import COHORT_MATRIX
from orderloom.plans import activity, cohorts
from orderloom.queries.inputs import silver_rows
from orderloom.sources.warehouse import Warehouse


def cohort_calendar_matrix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count distinct buyers by cohort and calendar month in long format. Save the wide matrix under the query name."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return cohorts.matrix_cells(
        COHORT_MATRIX.build(silver_rows(spark, data_dir), warehouse)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention by months since first purchase."""
    return cohorts.retention(silver_rows(spark, data_dir))


def cohort_cumulative_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative lifetime value per customer for each cohort."""
    return cast_decimals_to_double(
        cohorts.cumulative_value(silver_rows(spark, data_dir))
    )


def monthly_buyer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained and reactivated buyers, and those who churned since the previous month."""
    return activity.monthly_buyer_lifecycle(silver_rows(spark, data_dir))


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct buyer counts per day and over trailing 7- and 30-day windows."""
    return activity.active_buyers(silver_rows(spark, data_dir))


def churn_month_end_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers at risk of churn as of each month end."""
    return activity.churn_history(silver_rows(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to second purchase, treating buyers who have not yet reordered as right-censored."""
    return activity.repurchase_survival(silver_rows(spark, data_dir))
