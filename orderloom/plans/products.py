"""Product and supplier revenue analysis."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    MONTH_PARTITION_COLUMNS,
    month_start,
    calendar_months_between,
)
from orderloom.functions.labels import bucket_label
from orderloom.functions.money import (
    round_to_cents,
    to_decimal_price,
    safe_divide,
    paid_units,
    rounded_ratio,
    decimal_sum,
)
from orderloom.operators.joins import join_null_safe
from orderloom.operators.lineup import DistributedWindow
from orderloom.operators.selection import leaders_per_group
from orderloom.plans.sales import revenue_by
from orderloom.runtime.scratch import materialize

PRODUCT = ("product_id", "product_name")
CATEGORY_MONTH = (*MONTH_PARTITION_COLUMNS, "category")
# Upper bounds on cumulative revenue share for classes A and B. The rest is class C.
ABC_LIMITS = {"A": Decimal("0.80"), "B": Decimal("0.95")}
DEFAULT_ABC_CLASS = "C"
# Upper bounds on the coefficient of variation of monthly demand for classes X and Y. The rest is class Z.
XYZ_LIMITS = {"X": 0.5, "Y": 1.0}
# Top-ranked products are broadcast as hash buckets to bound the broadcast size regardless of ties.
_LEADER_BUCKETS = 2**20


def product_revenue(silver: DataFrame) -> DataFrame:
    """Return total revenue per product sold, rounded to cents."""
    return revenue_by(silver, PRODUCT, "total_revenue").withColumn(
        "total_revenue", round_to_cents("total_revenue")
    )


def monthly_product_revenue(silver: DataFrame) -> DataFrame:
    """Return revenue per month, category and product, rounded to cents."""
    monthly_revenue = revenue_by(silver, [*CATEGORY_MONTH, *PRODUCT], "product_revenue")
    return monthly_revenue.withColumn(
        "product_revenue", round_to_cents("product_revenue")
    )


def with_monthly_change(
    monthly_revenue: DataFrame, consecutive: bool = False
) -> DataFrame:
    """Add ``prev_month_revenue`` and ``mom_revenue_change`` to the output of ``monthly_product_revenue``.

    Both refer to the product's previous month with sales. With ``consecutive``, both are null
    unless that is the preceding calendar month.
    """
    product_window = Window.partitionBy("product_id").orderBy(
        *CATEGORY_MONTH, "product_name"
    )
    prev_revenue = F.lag("product_revenue").over(product_window)
    if consecutive:
        month_index = F.col("order_year") * 12 + F.col("order_month")
        prev_revenue = F.when(
            F.lag(month_index).over(product_window) == month_index - 1, prev_revenue
        )
    return monthly_revenue.withColumns(
        {
            "prev_month_revenue": prev_revenue,
            "mom_revenue_change": F.col("product_revenue") - prev_revenue,
        }
    )


def product_performance(
    silver: DataFrame, top: int = 3, consecutive: bool = False
) -> DataFrame:
    """Return the top products per category and month, with revenue share and month-over-month change.

    Shares and changes take all products into account, not only the top-ranked ones.
    """
    monthly_revenue = monthly_product_revenue(silver)
    totals = monthly_revenue.groupBy(*CATEGORY_MONTH).agg(
        F.sum("product_revenue").alias("category_monthly_revenue")
    )
    revenue_desc = [F.desc_nulls_last("product_revenue")]
    # Revenue history is only needed for products that are top-ranked in at least one month.
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(_LEADER_BUCKETS))
    top_buckets = leaders_per_group(
        monthly_revenue, CATEGORY_MONTH, revenue_desc, top, "_rank"
    ).select(bucket.alias("_bucket"))
    candidates = monthly_revenue.join(
        F.broadcast(top_buckets.distinct()), bucket == F.col("_bucket")
    ).drop("_bucket")
    with_change = with_monthly_change(candidates, consecutive)
    top_products = leaders_per_group(
        with_change, CATEGORY_MONTH, revenue_desc, top, "category_rank"
    )
    share = rounded_ratio(
        F.col("product_revenue") * 100, F.col("category_monthly_revenue"), 2
    )
    return join_null_safe(top_products, totals, CATEGORY_MONTH).select(
        *monthly_revenue.columns,
        "category_monthly_revenue",
        share.alias("percent_of_total_revenue"),
        "prev_month_revenue",
        "mom_revenue_change",
        "category_rank",
    )


def abc_classes(
    silver: DataFrame, limits: Mapping[str, Decimal] = ABC_LIMITS
) -> DataFrame:
    """Assign ABC classes by the revenue share of all products with equal or higher revenue (``cum_pct``).

    Products with equal revenue share a class, and a product that crosses a limit falls into the next class.
    """
    window = DistributedWindow.of(product_revenue(silver), ["total_revenue", *PRODUCT])
    with_totals = (
        window.ahead("weaker", "total_revenue", ties=["total_revenue"])
        .overall("whole", "total_revenue")
        .rows()
    )
    grand_total = F.col("whole")
    cum_revenue = grand_total - F.col("weaker")
    # Multiply the limits by the total to avoid the rounding that division would introduce.
    thresholds = {
        label: F.abs(grand_total) * F.lit(limit) for label, limit in limits.items()
    }
    abc_class = bucket_label(
        F.when(grand_total > 0, cum_revenue).when(grand_total < 0, -cum_revenue),
        thresholds,
        DEFAULT_ABC_CLASS,
    )
    cum_pct = safe_divide(cum_revenue, grand_total)
    return with_totals.select(
        *PRODUCT,
        "total_revenue",
        cum_pct.alias("cum_pct"),
        abc_class.alias("abc_class"),
    )


def abc_xyz_classes(
    silver: DataFrame, limits: Mapping[str, float] = XYZ_LIMITS
) -> DataFrame:
    """Assign each product an ABC (revenue) and XYZ (demand variability) class for inventory planning.

    ``demand_variation`` is the coefficient of variation (standard deviation / mean) of a product's
    monthly units. It covers every month from the product's first sale to the latest order overall,
    and is null unless the mean is positive.
    """
    monthly_sales = materialize(
        silver.groupBy(*PRODUCT, month_start("order_date").alias("month_start")).agg(
            decimal_sum("order_revenue").alias("order_revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    units = F.when(F.isnotnull("month_start"), F.col("units").cast("decimal(18,0)"))
    demand = monthly_sales.groupBy(*PRODUCT).agg(
        F.min("month_start").alias("first_month"),
        F.sum(units).alias("units"),
        F.sum(units * units).alias("squares"),
    )
    num_months = (
        calendar_months_between(
            monthly_sales.agg(F.max("month_start")).scalar(), "first_month"
        )
        + 1
    )
    total_units = F.col("units")
    variation = F.when(
        total_units > 0,
        safe_divide(
            F.sqrt(num_months * F.col("squares") - total_units * total_units),
            total_units,
        ),
    )
    product_variation = demand.select(*PRODUCT, variation.alias("demand_variation"))
    classified = join_null_safe(
        abc_classes(monthly_sales).drop("cum_pct"), product_variation, PRODUCT
    )
    return classified.withColumn(
        "xyz_class", bucket_label(F.col("demand_variation"), limits, "Z")
    )


def pareto_share(silver: DataFrame, top: Decimal = Decimal("0.2")) -> DataFrame:
    """Return a single row with the revenue share of the ``top`` fraction of products, ranked by revenue."""
    window = DistributedWindow.of(
        product_revenue(silver), [F.desc_nulls_last("total_revenue"), *PRODUCT]
    )
    ranked = window.ahead("better").overall("products").rows()
    is_top = F.col("better") < F.col("products") * F.lit(top)
    top_revenue = F.sum(F.when(is_top, F.col("total_revenue")))
    return ranked.agg(
        F.count("*").alias("product_count"),
        F.count_if(is_top).alias("top_count"),
        top_revenue.alias("top_revenue"),
        F.sum("total_revenue").alias("all_revenue"),
        safe_divide(top_revenue, F.sum("total_revenue")).alias("top_share"),
    )


def supplier_scorecard(silver: DataFrame) -> DataFrame:
    """Return margin, loss-making orders, return rate and shipping time per supplier.

    Revenue and margin only include orders whose revenue and cost are both non-null.
    """
    margin = F.col("margin")
    days_to_ship = F.col("days_to_ship")
    return (
        silver.withColumn(
            "margin",
            F.col("order_revenue") - F.col("quantity") * to_decimal_price("cost_price"),
        )
        .groupBy("supplier_id")
        .agg(
            F.count_distinct("product_id").alias("product_count"),
            F.count("*").alias("order_count"),
            decimal_sum(F.when(margin.isNotNull(), F.col("order_revenue"))).alias(
                "revenue"
            ),
            decimal_sum(margin).alias("gross_margin"),
            F.count_if(margin < 0).alias("loss_orders"),
            safe_divide(F.count_if("is_returned"), F.count("*")).alias("return_rate"),
            F.avg(F.when(days_to_ship >= 0, days_to_ship)).alias("avg_days_to_ship"),
        )
    )


def price_restatement(
    orders: DataFrame, old_catalogue: DataFrame, new_catalogue: DataFrame
) -> DataFrame:
    """Return added, dropped and repriced products, with their cleansed orders' revenue at old and new prices."""

    def aggregate_prices(catalogue: DataFrame, prefix: str) -> DataFrame:
        by_product = catalogue.filter(F.isnotnull("product_id")).groupBy("product_id")
        return by_product.agg(
            F.max(to_decimal_price("unit_price")).alias(f"{prefix}_price"),
            F.count("*").alias(f"{prefix}_rows"),
        )

    change_kind = (
        F.when(F.isnull("old_rows"), "added")
        .when(F.isnull("new_rows"), "dropped")
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "repriced")
    )
    changes = (
        aggregate_prices(old_catalogue, "old")
        .join(aggregate_prices(new_catalogue, "new"), "product_id", "full")
        .select(
            "product_id", change_kind.alias("change_kind"), "old_price", "new_price"
        )
        .filter(F.isnotnull("change_kind"))
    )
    # Revenue is linear in the price, so pre-aggregate orders per product before applying either price.
    # The cast leaves enough precision for units * price to keep all eight decimal places.
    sales = orders.groupBy("product_id").agg(
        F.count("*").alias("order_count"),
        F.sum(paid_units()).cast("decimal(23,4)").alias("units"),
    )
    return changes.join(sales, "product_id", "left").select(
        *changes.columns,
        F.zeroifnull("order_count").alias("order_count"),
        (F.col("units") * F.col("old_price")).alias("old_revenue"),
        (F.col("units") * F.col("new_price")).alias("new_revenue"),
    )
