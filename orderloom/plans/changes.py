"""Change log of Silver orders per delivery, used to explain restated figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import decimal_sum
from orderloom.operators.joins import prefilter_dimension
from orderloom.operators.selection import first_per_group
from orderloom.plans.cleansing import (
    median_discount,
    order_versions,
    version_precedence,
)
from orderloom.plans.enrichment import enrich_keeping_orphans
from orderloom.sources.feeds import Feeds


def _superseding_versions(orders_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return order versions that supersede all earlier ones. ``delivery_no`` is null for the initial load."""
    combined_df = prefilter_dimension(orders_df, updates_df, "order_id").unionByName(
        updates_df, allowMissingColumns=True
    )
    versions_df = order_versions(
        combined_df, median_discount(orders_df), carried=["delivery_no"]
    )
    candidates_df = first_per_group(
        versions_df, ["order_id", "delivery_no"], version_precedence()
    )
    precedence_window = Window.partitionBy("order_id").orderBy(
        *version_precedence(), "delivery_no"
    )
    delivery_key = F.struct("delivery_no")
    return (
        candidates_df.withColumn(
            "wins", delivery_key == F.min(delivery_key).over(precedence_window)
        )
        .filter("wins")
        .drop("wins")
    )


def order_changes(feeds: Feeds, updates_df: DataFrame) -> DataFrame:
    """Return one row per delivery and changed Silver order, with the old and new order date and revenue.

    All deliveries are compared in one pass. An order's history has at most one row per delivery.
    """
    superseding_df = _superseding_versions(feeds.orders, updates_df)
    enriched_df = enrich_keeping_orphans(
        superseding_df, feeds._replace(orders=updates_df), ["delivery_no"]
    )
    grouped_versions = enriched_df.groupBy(
        "order_id", "delivery_no", "order_date", "is_orphan"
    )
    states_df = grouped_versions.agg(decimal_sum("order_revenue").alias("revenue"))
    state = F.when(~F.col("is_orphan"), F.struct("order_date", "revenue"))
    history_window = Window.partitionBy("order_id").orderBy("delivery_no")
    old, new = F.col("old"), F.col("new")
    return (
        states_df.withColumns({"old": F.lag(state).over(history_window), "new": state})
        .filter(F.isnotnull("delivery_no") & F.coalesce(old, new).isNotNull())
        .select(
            "delivery_no",
            "order_id",
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "removed")
            .otherwise("updated")
            .alias("change_kind"),
            old["order_date"].alias("old_order_date"),
            new["order_date"].alias("new_order_date"),
            old["revenue"].alias("old_revenue"),
            new["revenue"].alias("new_revenue"),
            (F.zeroifnull(new["revenue"]) - F.zeroifnull(old["revenue"])).alias(
                "revenue_change"
            ),
        )
    )
