"""Revenue by date, geography and discount band, from Silver orders."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start, calendar_months_between
from orderloom.functions.labels import bucket_label
from orderloom.functions.money import (
    round_to_cents,
    to_decimal_price,
    to_decimal_rate,
    safe_divide,
    rounded_count_ratio,
    rounded_ratio,
    decimal_sum,
)
from orderloom.operators.calendar import day_range_window
from orderloom.plans.enrichment import filter_dated_orders

SALES_DAY = ("order_date", "category")
# Inclusive upper bound of each discount band.
DISCOUNT_BANDS = {
    "none": Decimal(0),
    "low": Decimal("0.10"),
    "medium": Decimal("0.25"),
    "deep": Decimal(1),
}


def revenue_by(silver: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Sum unrounded revenue by ``keys`` into ``output_col``."""
    return silver.groupBy(*keys).agg(decimal_sum("order_revenue").alias(output_col))


def daily_totals(silver: DataFrame, sign: Column | None = None) -> DataFrame:
    """Compute the unrounded sums and counts for ``daily_sales``. They are additive across batches of orders.

    A ``sign`` of -1 retracts an order from the totals.
    """
    measures = {
        "orders": F.lit(1),
        "returned_orders": F.col("is_returned").cast("int"),
        "units": F.col("quantity").cast("bigint"),
        "orders_with_units": F.isnotnull("quantity").cast("int"),
        "revenue": F.col("order_revenue"),
        "orders_with_revenue": F.isnotnull("order_revenue").cast("int"),
    }
    if sign is not None:
        measures = {
            name: F.when(sign < 0, -measure).otherwise(measure)
            for name, measure in measures.items()
        }
    return merge_daily_totals(
        silver.select(
            *SALES_DAY, *[measure.alias(name) for name, measure in measures.items()]
        )
    )


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Aggregate ``daily_totals`` rows into one row per day and category."""
    measure_columns = [name for name in totals.columns if name not in SALES_DAY]
    sums = [
        (decimal_sum(name) if name == "revenue" else F.sum(name)).alias(name)
        for name in measure_columns
    ]
    return totals.groupBy(*SALES_DAY).agg(*sums)


def finalize_daily_sales(totals: DataFrame) -> DataFrame:
    """Derive the rounded ``daily_sales`` metrics from ``daily_totals``."""
    revenue = F.col("revenue")
    order_count = F.col("orders")
    priced_order_count = F.col("orders_with_revenue")
    return totals.select(
        *SALES_DAY,
        F.when(priced_order_count > 0, round_to_cents(revenue)).alias("total_revenue"),
        order_count.alias("order_count"),
        F.when(F.col("orders_with_units") > 0, F.col("units")).alias("units_sold"),
        rounded_ratio(revenue, priced_order_count, 2).alias("avg_order_value"),
        rounded_count_ratio(F.col("returned_orders"), order_count, 4).alias(
            "return_rate"
        ),
    )


def daily_sales(silver: DataFrame) -> DataFrame:
    """Return revenue, order count, units, average order value and return rate per day and category."""
    return finalize_daily_sales(daily_totals(silver))


def trailing_revenue(
    silver: DataFrame, group: Sequence[str] = (), spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return daily and rolling revenue per group for each day with orders.

    Each span is a window length in calendar days, up to and including the current day.
    """
    daily = revenue_by(silver, [*group, "order_date"], "daily_revenue")
    return daily.withColumns(
        {
            f"rolling_{span}d_rev": round_to_cents(
                F.sum("daily_revenue").over(
                    day_range_window("order_date", 1 - span, 0, *group)
                )
            )
            for span in spans
        }
    )


def trading_day_revenue(silver: DataFrame, days: int = 7) -> DataFrame:
    """Return daily revenue and its rolling sum over the last ``days`` days with orders, ignoring calendar gaps."""
    rolling_window = Window.orderBy("order_date").rowsBetween(1 - days, 0)
    return revenue_by(
        filter_dated_orders(silver), ["order_date"], "daily_revenue"
    ).withColumns(
        {
            f"rolling_{days}_days_rev": round_to_cents(
                F.sum("daily_revenue").over(rolling_window)
            ),
            "first_day": F.min("order_date").over(rolling_window),
        }
    )


def revenue_anomalies(
    daily: DataFrame, days: int = 28, min_days: int = 7, max_z: float = 3.0
) -> DataFrame:
    """Flag ``daily_sales`` outliers by revenue z-score against the category's sales days in the preceding ``days``."""
    baseline_window = day_range_window("order_date", -days, -1, "category")
    revenue = F.col("total_revenue")
    baseline_days = F.count(revenue).over(baseline_window)
    mean = safe_divide(F.sum(revenue).over(baseline_window), baseline_days)
    has_variance = F.min(revenue).over(baseline_window) < F.max(revenue).over(
        baseline_window
    )
    z_score = F.when(
        (baseline_days >= min_days) & has_variance,
        safe_divide(revenue - mean, F.stddev_samp(revenue).over(baseline_window)),
    )
    return (
        daily.dropna(subset=["order_date", "total_revenue"])
        .select(
            "order_date",
            "category",
            "total_revenue",
            baseline_days.cast("int").alias("baseline_days"),
            mean.alias("baseline_mean"),
            z_score.alias("z_score"),
        )
        .withColumn("is_anomaly", F.coalesce(F.abs("z_score") > max_z, F.lit(False)))
    )


def geo_rollup(silver: DataFrame) -> DataFrame:
    """Return orders, distinct buyers and revenue per city, with state and country subtotals and a grand total."""
    geo_columns = ("country", "state", "city")
    geo_level = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("state") == 1, "country")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    # Pre-aggregate by buyer because the rollup replicates each input row to all four levels.
    buyer_totals = silver.groupBy(*geo_columns, "customer_id").agg(
        F.count("*").alias("order_count"), decimal_sum("order_revenue").alias("revenue")
    )
    rolled_up = buyer_totals.rollup(*geo_columns).agg(
        geo_level.alias("geo_level"),
        F.sum("order_count").alias("order_count"),
        F.count_distinct("customer_id").alias("buyers"),
        decimal_sum("revenue").alias("revenue"),
    )
    return rolled_up.select(
        "geo_level", *geo_columns, "order_count", "buyers", "revenue"
    )


def discount_bands(silver: DataFrame) -> DataFrame:
    """Return orders, units, revenue, discount amount and return rate per category and discount band."""
    discount = to_decimal_rate("discount_pct")
    band = bucket_label(F.when(discount >= 0, discount), DISCOUNT_BANDS, "invalid")
    return silver.groupBy("category", band.alias("band")).agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        decimal_sum("order_revenue").alias("revenue"),
        decimal_sum(
            F.col("quantity") * discount * to_decimal_price("unit_price")
        ).alias("discount_given"),
        safe_divide(F.count_if("is_returned"), F.count("*")).alias("return_rate"),
    )


def revenue_bridge(silver: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, mix and discount effects.

    ``volume_effect`` comes from the number of units, ``mix_effect`` from their mean catalogue
    price and ``discount_effect`` from the share of that price that was paid. They sum to
    ``revenue_change``, and are null if the previous calendar month had no sales.
    """
    category_window = Window.partitionBy("category").orderBy("month_start")
    is_consecutive = (
        calendar_months_between(
            "month_start", F.lag("month_start").over(category_window)
        )
        == 1
    )
    measures = {
        "revenue": decimal_sum("order_revenue"),
        "list_value": decimal_sum(F.col("quantity") * to_decimal_price("unit_price")),
        "units": F.sum("quantity"),
    }
    monthly_sales = (
        filter_dated_orders(silver)
        .filter(F.isnotnull("order_revenue"))
        .groupBy(month_start("order_date").alias("month_start"), "category")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumns(
            {
                f"prev_{name}": F.when(
                    is_consecutive, F.lag(name).over(category_window)
                )
                for name in measures
            }
        )
    )
    revenue = F.col("revenue")
    prev_revenue = F.col("prev_revenue")
    revenue_at_new_volume = prev_revenue * safe_divide(
        F.col("units"), F.col("prev_units")
    )
    revenue_at_new_mix = prev_revenue * safe_divide(
        F.col("list_value"), F.col("prev_list_value")
    )
    return monthly_sales.select(
        "month_start",
        "category",
        "revenue",
        (revenue - prev_revenue).alias("revenue_change"),
        (revenue_at_new_volume - prev_revenue).alias("volume_effect"),
        (revenue_at_new_mix - revenue_at_new_volume).alias("mix_effect"),
        (revenue - revenue_at_new_mix).alias("discount_effect"),
    )
