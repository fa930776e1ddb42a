"""Customer profile history and point-in-time reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import MONTH_PARTITION_COLUMNS, order_month_columns
from orderloom.functions.money import decimal_sum
from orderloom.operators.joins import join_as_of
from orderloom.operators.lineup import DistributedWindow
from orderloom.operators.selection import first_per_group
from orderloom.plans.enrichment import filter_dated_orders


def _segment_events(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Union segment updates with the customer feed's initial segments, whose null ``changed_at`` sorts first."""
    return (
        updates.select("customer_id", "segment", "changed_at", "change_id")
        .unionByName(
            customers.select("customer_id", "segment"), allowMissingColumns=True
        )
        .filter(F.isnotnull("customer_id"))
    )


def _latest_segment(events: DataFrame, time_col: str) -> DataFrame:
    precedence = [
        F.desc("changed_at"),
        F.desc("change_id"),
        F.asc_nulls_last("segment"),
    ]
    return first_per_group(events, ["customer_id", time_col], precedence).select(
        "customer_id", time_col, "segment"
    )


def segment_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer segments, valid from ``valid_from`` up to ``valid_to``.

    A null bound is open-ended. An update that leaves the segment unchanged does not start a new period.
    """
    events = _latest_segment(_segment_events(customers, updates), "changed_at")
    # Wrap in a struct to distinguish a previous event with a null segment from no previous event.
    segment_struct = F.struct("segment")
    with_previous = (
        DistributedWindow.of(events, ["changed_at"], ["customer_id"])
        .previous("before", segment_struct)
        .rows()
    )
    changes = with_previous.filter(~F.col("before").eqNullSafe(segment_struct)).drop(
        "before"
    )
    periods = DistributedWindow.of(changes, ["changed_at"], ["customer_id"]).following(
        "valid_to", F.col("changed_at")
    )
    return (
        periods.ahead("earlier_periods")
        .rows()
        .select(
            "customer_id",
            (F.col("earlier_periods") + 1).cast("int").alias("period_no"),
            "segment",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def revenue_by_segment_at_order_time(
    silver: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return monthly order counts and revenue by customer segment as of the start of the order date."""
    effective_date = F.date_add(
        (F.col("changed_at") - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
    )
    segments = _latest_segment(
        _segment_events(customers, updates).withColumn("order_date", effective_date),
        "order_date",
    )
    daily_orders = (
        filter_dated_orders(silver)
        .groupBy("customer_id", "order_date", F.col("segment").alias("listed_segment"))
        .agg(
            F.count("*").alias("orders"), decimal_sum("order_revenue").alias("revenue")
        )
    )
    is_unchanged = F.col("segment").eqNullSafe(F.col("listed_segment"))
    return (
        join_as_of(daily_orders, segments, "customer_id", "order_date", "profile")
        .withColumns({"segment": F.col("profile.segment"), **order_month_columns()})
        .groupBy(*MONTH_PARTITION_COLUMNS, "segment")
        .agg(
            F.sum("orders").alias("order_count"),
            decimal_sum("revenue").alias("revenue"),
            F.sum(F.when(is_unchanged, 0).otherwise(F.col("orders"))).alias(
                "reassigned_orders"
            ),
        )
    )
