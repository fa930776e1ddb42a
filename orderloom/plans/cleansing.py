"""Cleanse and deduplicate raw orders to one row per order.

Step order matters: the median discount is computed over all versions with non-null keys and is
imputed before deduplication, so imputed values also take part in tie-breaking.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_date
from orderloom.operators.key_filter import split_by_bloom_filter
from orderloom.operators.ranking import exact_quantile
from orderloom.operators.selection import first_per_group, nulls_last
from orderloom.runtime.scratch import materialize
from orderloom.runtime.sizing import broadcast_threshold, is_small
from orderloom.sources.feeds import ORDERS

MEDIAN = Fraction(1, 2)
DATE_COLUMNS = ("order_date", "shipped_date")
# These columns break ties between versions with the same date, so deduplication does not depend on row order.
TIE_BREAKERS = tuple(
    name for name in ORDERS.names if name not in ("order_id", "order_date")
)


def has_keys() -> Column:
    """Return a predicate that is true when both ``order_id`` and ``customer_id`` are non-null."""
    return F.isnotnull("order_id") & F.isnotnull("customer_id")


def parse_dates(orders_df: DataFrame) -> DataFrame:
    """Parse the order and shipping dates; malformed values become null."""
    return orders_df.withColumns({name: parse_date(name) for name in DATE_COLUMNS})


def median_discount(orders_df: DataFrame) -> float | None:
    """Return the exact lower median discount over all raw rows with non-null keys."""
    return exact_quantile(orders_df.filter(has_keys()), "discount_pct", MEDIAN)


def order_versions(
    orders_df: DataFrame, default_discount: float | None, carried: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with null keys, parse dates and impute missing discounts, passing ``carried`` columns through."""
    fill_value = F.lit(default_discount).cast("double")
    valid_df = parse_dates(orders_df.select(*ORDERS.names, *carried).filter(has_keys()))
    return valid_df.withColumn(
        "discount_pct", F.coalesce(F.nanvl("discount_pct", fill_value), fill_value)
    )


def version_precedence() -> list[Column]:
    """Return sort keys that put an order's latest version first and undated versions last."""
    return [F.desc_nulls_last("order_date"), *nulls_last(*TIE_BREAKERS)]


def latest_versions(orders_df: DataFrame, default_discount: float | None) -> DataFrame:
    """Return the latest version of each order.

    Each map task emits only its latest version of an order, so bulk duplicates are dropped before the shuffle.
    """
    return first_per_group(
        order_versions(orders_df, default_discount), ["order_id"], version_precedence()
    )


def latest_stored_versions(
    orders_df: DataFrame, default_discount: float | None
) -> DataFrame:
    """Like ``latest_versions``, for file-backed orders. Ids are counted first so most unique orders skip the shuffle."""
    if is_small(orders_df) or broadcast_threshold(orders_df.sparkSession) <= 0:
        return latest_versions(orders_df, default_discount)
    version_counts_df = orders_df.filter(has_keys()).groupBy("order_id").count()
    possible_duplicates_df, unique_df = split_by_bloom_filter(
        orders_df,
        materialize(version_counts_df.filter(F.col("count") > 1).select("order_id")),
    )
    return latest_versions(possible_duplicates_df, default_discount).unionByName(
        order_versions(unique_df, default_discount)
    )


def cleanse_orders(orders_df: DataFrame) -> DataFrame:
    """Cleanse a raw order feed and deduplicate it to one row per order."""
    return latest_versions(orders_df, median_discount(orders_df))
