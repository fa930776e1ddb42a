"""Buyer activity, retention and churn metrics over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start, calendar_months_between
from orderloom.functions.labels import CHURN_DAYS
from orderloom.functions.money import safe_divide
from orderloom.operators.calendar import count_rolling_active_keys, cumulative_window
from orderloom.plans.cohorts import buyer_months
from orderloom.plans.enrichment import filter_dated_orders
from orderloom.runtime.scratch import materialize


def monthly_buyer_lifecycle(silver_df: DataFrame) -> DataFrame:
    """Count each month's new, retained and won-back buyers, and those who lapsed since the previous month."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    month_gap = F.col("pause")
    monthly_df = (
        buyer_months(filter_dated_orders(silver_df))
        .withColumn(
            "pause",
            calendar_months_between(
                "month_start", F.lag("month_start").over(customer_window)
            ),
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("active_buyers"),
            F.count_if(month_gap.isNull()).alias("new_buyers"),
            F.count_if(month_gap == 1).alias("retained_buyers"),
            F.count_if(month_gap > 1).alias("won_back_buyers"),
        )
    )
    month_window = Window.orderBy("month_start")
    is_consecutive_month = (
        calendar_months_between("month_start", F.lag("month_start").over(month_window))
        == 1
    )
    lapsed_buyers = F.when(
        is_consecutive_month,
        F.lag("active_buyers").over(month_window) - F.col("retained_buyers"),
    )
    return monthly_df.withColumn("lapsed_buyers", F.zeroifnull(lapsed_buyers))


def active_buyers(
    silver_df: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return exact distinct buyer counts for each day with orders and for its trailing ``window_days``."""
    days_by_column = {f"buyers_{days}d": days for days in (1, *window_days)}
    daily_df = count_rolling_active_keys(
        filter_dated_orders(silver_df),
        "customer_id",
        "order_date",
        days_by_column,
        sparse=True,
    )
    return daily_df.filter(F.col("buyers_1d") > 0).select("order_date", *days_by_column)


def churn_history(silver_df: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return a churn snapshot for each month with orders, as of month end or the latest order date if earlier."""
    daily_df = count_rolling_active_keys(
        filter_dated_orders(silver_df),
        "customer_id",
        "order_date",
        {"buyers": 1, "active": churn_days},
        sparse=True,
    )
    customer_count = F.max("ever_active")
    active_count = F.max_by("active", "order_date")
    return (
        daily_df.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.sum("buyers").alias("buyers"),
            F.max("order_date").alias("snapshot_date"),
            customer_count.alias("customer_count"),
            (customer_count - active_count).alias("at_risk_customers"),
            active_count.alias("active_customers"),
            safe_divide(customer_count - active_count, customer_count).alias(
                "at_risk_share"
            ),
        )
        .filter(F.col("buyers") > 0)
        .drop("month", "buyers")
    )


def repurchase_survival(silver_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days between a customer's first and second distinct order dates.

    Customers with a single order date are right-censored at the latest order date in the data.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    customer_dates_df = materialize(
        filter_dated_orders(silver_df)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("next_day", F.lead("order_date").over(customer_window))
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first"),
            F.min("next_day").alias("second"),
            F.max("order_date").alias("last"),
        )
        .drop("customer_id")
    )
    observed_until = F.coalesce("second", customer_dates_df.agg(F.max("last")).scalar())
    durations_df = (
        customer_dates_df.withColumn(
            "duration_days", F.datediff(observed_until, "first")
        )
        .groupBy("duration_days")
        .agg(F.count("*").alias("leaving"), F.count("second").alias("repurchased"))
    )
    hazard = safe_divide(F.col("repurchased"), F.col("at_risk"))
    return (
        durations_df.withColumn(
            "at_risk", F.sum("leaving").over(Window.orderBy(F.desc("duration_days")))
        )
        .filter(F.col("repurchased") > 0)
        .select("duration_days", "at_risk", "repurchased")
        .withColumn(
            "survival", F.product(1 - hazard).over(cumulative_window("duration_days"))
        )
    )
