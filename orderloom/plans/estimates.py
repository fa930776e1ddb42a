"""Approximate aggregations using mergeable sketches, which need one scan and minimal shuffling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import MONTH_PARTITION_COLUMNS, format_month
from orderloom.plans.cleansing import has_keys
from orderloom.plans.enrichment import filter_dated_orders
from orderloom.plans.loyalty import MEMBER, TIERS
from orderloom.plans.sales import revenue_by
from orderloom.runtime.scratch import materialize, create_local_df

# Merging quantile sketches increases their error, so tighten the requested bound by this factor.
QUANTILE_MARGIN = 4
# 2^12 registers: at most 4 KiB per sketch and a standard error of 1.6%.
BUYER_SKETCH_BITS = 12
# Per-task frequent-items sketches are merged into this many groups, whose counts are then summed.
MERGE_GROUPS = 256


def _percents_to_fractions(percents: Sequence[int]) -> list[float]:
    return [percent / 100 for percent in percents]


def discount_quantiles(
    orders_df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.01,
) -> DataFrame:
    """Return an observed discount within ``rank_error`` of each percentile, over raw orders with non-null keys."""
    discounts_df = orders_df.filter(has_keys()).select("discount_pct").dropna()
    quantiles = discounts_df.approxQuantile(
        "discount_pct",
        _percents_to_fractions(percentiles),
        rank_error / QUANTILE_MARGIN,
    )
    quantiles_df = create_local_df(
        orders_df.sparkSession,
        zip_longest(percentiles, quantiles),
        "pcent int, discount double",
    )
    return quantiles_df.select(
        "pcent",
        discounts_df.agg(F.count("*")).scalar().alias("value_count"),
        "discount",
    )


def order_value_quantiles(
    silver_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return an observed order value within ``rank_error`` of each percentile, per month and category."""
    quantiles = F.percentile_approx(
        "value",
        _percents_to_fractions(percentiles),
        round(QUANTILE_MARGIN / rank_error),
    )
    return (
        silver_df.withColumn("value", F.col("order_revenue").cast("double"))
        .groupBy(*MONTH_PARTITION_COLUMNS, "category")
        .agg(
            F.count("value").alias("order_count"),
            *[
                quantiles[index].alias(f"p{percentile}_value")
                for index, percentile in enumerate(percentiles)
            ],
        )
        .filter(F.col("order_count") > 0)
    )


def daily_buyer_sketches(silver_df: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of buyers per day and category."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), BUYER_SKETCH_BITS).alias(
        "buyers"
    )
    return (
        filter_dated_orders(silver_df)
        .groupBy("order_date", "category")
        .agg(F.count("*").alias("order_count"), sketch)
    )


def buyers_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate monthly, yearly and all-time distinct buyers per category."""
    aggregations = [
        F.sum("order_count").alias("order_count"),
        F.hll_union_agg("buyers").alias("buyers"),
    ]
    monthly_df = sketches_df.groupBy(
        "category", format_month("order_date").alias("month")
    ).agg(*aggregations)
    return (
        monthly_df.withColumn(
            "period",
            F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all"))),
        )
        .groupBy("category", "period")
        .agg(*aggregations)
        .select(
            "category",
            "period",
            "order_count",
            F.hll_sketch_estimate("buyers").alias("approx_buyers"),
        )
    )


def threshold_tiers(silver_df: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Assign loyalty tiers by approximate spend quartile. ``tier_floor`` is the tier's exclusive lower bound."""
    spend_df = materialize(
        revenue_by(silver_df, MEMBER, "clv").withColumn(
            "clv", F.col("clv").cast("double")
        )
    )
    probabilities = [index / len(TIERS) for index in range(1, len(TIERS))]
    thresholds = spend_df.approxQuantile(
        "clv", probabilities, rank_error / QUANTILE_MARGIN
    )
    tier = F.lit(TIERS[-1])
    tier_floor = F.lit(None).cast("double")
    for tier_name, threshold in zip(reversed(TIERS[:-1]), thresholds):
        tier = F.when(F.col("clv") > threshold, tier_name).otherwise(tier)
        tier_floor = F.when(F.col("clv") > threshold, threshold).otherwise(tier_floor)
    return spend_df.withColumns({"loyalty_tier": tier, "tier_floor": tier_floor})


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in: int = 1000
) -> DataFrame:
    """Return string column values with a frequency of at least ``1 / one_in``, with estimated row counts.

    The frequent-items sketches track ``20 * one_in`` values, so their combined error stays below a
    quarter of the threshold regardless of row order. Filtering at 75% of the threshold therefore
    yields no false negatives and excludes values at or below half the threshold.
    """
    max_items_tracked = F.lit(20 * one_in)
    sketches = [
        F.call_function(
            "approx_top_k", F.col(name), max_items_tracked, max_items_tracked
        ).alias(name)
        for name in columns
    ]
    return (
        df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(*sketches)
        .unpivot([], list(columns), "column_name", "values")
        .select("column_name", F.inline("values").alias("key_value", "rows"))
        .filter(F.isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("approx_rows"))
        .filter(F.col("approx_rows") * one_in >= df.agg(F.count("*")).scalar() * 0.75)
    )
