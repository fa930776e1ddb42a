"""Shipping lead times, order backlog and status transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import safe_divide, decimal_sum
from orderloom.operators.calendar import cumulative_window
from orderloom.operators.selection import first_per_group
from orderloom.plans.cleansing import order_versions, version_precedence
from orderloom.plans.enrichment import filter_dated_orders
from orderloom.runtime.scratch import materialize


def shipping_percentiles(
    silver: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles and the mean of days to ship, per country and category.

    Uses a histogram with one row per ``days_to_ship`` value to avoid sorting each group's orders.
    Orders that shipped before their order date are counted separately.
    """
    group_keys = ("country", "category")
    days = F.col("days_to_ship")
    histogram = (
        silver.filter(days.isNotNull())
        .groupBy(*group_keys, "days_to_ship")
        .agg(
            F.count_if(days >= 0).alias("timed"), F.count_if(days < 0).alias("negative")
        )
        .withColumn(
            "reached",
            F.sum("timed").over(cumulative_window("days_to_ship", *group_keys)),
        )
        .withColumn("size", F.sum("timed").over(Window.partitionBy(*group_keys)))
    )
    percentiles = [
        F.min(
            F.when(
                (days >= 0) & (F.col("reached") * 100 >= F.col("size") * percent), days
            )
        ).alias(f"p{percent}_days")
        for percent in percents
    ]
    return histogram.groupBy(*group_keys).agg(
        F.sum("timed").alias("timed_orders"),
        F.sum("negative").alias("negative_orders"),
        *percentiles,
        safe_divide(F.sum(F.col("timed") * days), F.sum("timed")).alias("avg_days"),
    )


def open_backlog(silver: DataFrame) -> DataFrame:
    """Return the count and revenue of orders placed but not yet shipped, per trading day and category.

    An order enters the backlog on its order date and leaves on its shipping date. The backlog is
    the running sum of these deltas, so the work per order is independent of how long it stays open.
    """
    order_intervals = materialize(
        filter_dated_orders(silver)
        .groupBy("category", "order_date", "shipped_date")
        .agg(
            F.count("*").alias("orders"),
            F.zeroifnull(decimal_sum("order_revenue")).alias("revenue"),
        )
    )
    backlog_intervals = order_intervals.filter(
        F.col("shipped_date") > F.col("order_date")
    )
    deltas = backlog_intervals.select(
        "category", F.col("order_date").alias("day"), "orders", "revenue"
    ).union(
        backlog_intervals.select(
            "category", "shipped_date", -F.col("orders"), -F.col("revenue")
        )
    )
    running_totals = (
        deltas.groupBy("category", "day")
        .agg(F.sum("orders").alias("orders"), decimal_sum("revenue").alias("revenue"))
        .select(
            "category",
            "day",
            F.date_sub(
                F.lead("day").over(Window.partitionBy("category").orderBy("day")), 1
            ).alias("until"),
            F.sum("orders")
            .over(cumulative_window("day", "category"))
            .alias("waiting_orders"),
            F.sum("revenue")
            .over(cumulative_window("day", "category"))
            .alias("waiting_revenue"),
        )
        .withColumn(
            "until", F.least("until", order_intervals.agg(F.max("order_date")).scalar())
        )
        .filter((F.col("waiting_orders") > 0) & (F.col("day") <= F.col("until")))
    )
    trading_days = order_intervals.select(
        F.col("order_date").alias("trading_day")
    ).distinct()
    daily_backlog = running_totals.select(
        F.explode(F.sequence("day", "until")).alias("trading_day"),
        "category",
        "waiting_orders",
        "waiting_revenue",
    )
    return daily_backlog.join(trading_days, "trading_day", "semi")


def status_transitions(orders: DataFrame) -> DataFrame:
    """Count order status transitions in the raw feed, with the mean and maximum days between statuses.

    An order's status on a given day comes from that day's highest-precedence version. A transition
    to the same status indicates a correction to another field.
    """
    versions = filter_dated_orders(order_versions(orders, default_discount=None))
    daily_versions = first_per_group(
        versions, ["order_id", "order_date"], version_precedence()
    )
    order_window = Window.partitionBy("order_id").orderBy("order_date")
    transitions = daily_versions.select(
        F.lag("status").over(order_window).alias("from_status"),
        F.col("status").alias("to_status"),
        F.datediff("order_date", F.lag("order_date").over(order_window)).alias("days"),
    )
    return (
        transitions.filter(F.isnotnull("days"))
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("move_count"),
            F.avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )
