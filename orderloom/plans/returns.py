"""Return rates, return reasons and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import MONTH_PARTITION_COLUMNS, parse_date
from orderloom.functions.labels import matching_labels, is_shipped
from orderloom.functions.money import (
    round_to_cents,
    to_decimal_price,
    safe_divide,
    rounded_count_ratio,
    decimal_sum,
)
from orderloom.operators.joins import join_dimension
from orderloom.operators.ranking import with_group_total
from orderloom.runtime.scratch import materialize
from orderloom.sources.feeds import RETURNS


def _deduplicate_returns(returns: DataFrame) -> DataFrame:
    return returns.select(*RETURNS.names).distinct()


def category_return_rate(silver: DataFrame) -> DataFrame:
    """Compute the share of returned orders per category."""
    order_count = F.count("*")
    returned_count = F.count_if("is_returned")
    return silver.groupBy("category").agg(
        order_count.alias("order_count"),
        returned_count.alias("returned_orders"),
        rounded_count_ratio(returned_count, order_count, 4).alias("return_rate"),
    )


def net_revenue(silver: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute revenue net of refunds per category and order month. Duplicate return records count once."""
    refunds = (
        _deduplicate_returns(returns)
        .groupBy("order_id")
        .agg(F.sum(to_decimal_price("refund_amount")).alias("refund"))
    )
    # Keep the join key only for returned orders, so all others are pre-aggregated before the join and shuffle.
    returned_id = F.when(F.col("is_returned"), F.col("order_id")).alias("order_id")
    sales = silver.groupBy(*MONTH_PARTITION_COLUMNS, "category", returned_id).agg(
        F.count("*").alias("orders"), decimal_sum("order_revenue").alias("revenue")
    )
    return (
        sales.join(refunds, "order_id", "left")
        .groupBy(*MONTH_PARTITION_COLUMNS, "category")
        .agg(
            F.sum("orders").alias("order_count"),
            F.zeroifnull(decimal_sum("revenue")).alias("gross_revenue"),
            F.zeroifnull(decimal_sum(F.col("refund") * F.col("orders"))).alias(
                "refunds"
            ),
        )
        .withColumn("net_revenue", F.col("gross_revenue") - F.col("refunds"))
    )


def return_reasons(silver: DataFrame, returns: DataFrame) -> DataFrame:
    """Count returns per category and reason, with their share of category returns and mean days to return."""
    orders = materialize(
        silver.filter("is_returned")
        .select("order_id", "order_date", "category")
        .distinct()
    )
    matched = join_dimension(
        _deduplicate_returns(returns),
        orders,
        ["order_id"],
        spread_by=RETURNS.names,
        keys_like=returns,
    )
    reason_stats = matched.groupBy("category", "reason_code").agg(
        F.count("*").alias("return_count"),
        F.avg(F.datediff(parse_date("return_date"), "order_date")).alias(
            "avg_days_to_return"
        ),
    )
    return with_group_total(
        reason_stats, ["category"], "return_count", "category_returns"
    ).select(
        "category",
        "reason_code",
        "return_count",
        safe_divide(F.col("return_count"), F.col("category_returns")).alias(
            "share_of_category"
        ),
        "avg_days_to_return",
    )


def refund_exceptions(silver: DataFrame, returns: DataFrame) -> DataFrame:
    """Find returned orders with suspicious refunds for finance to review, one row per ``finding``.

    If an order appears in Silver at several prices, its highest revenue is used. As in the funnel,
    an order with a null status is treated as unshipped.
    """
    orders = (
        silver.filter("is_returned")
        .groupBy("order_id", "order_date", "status")
        .agg(F.max("order_revenue").alias("order_revenue"))
    )
    refund_amount = to_decimal_price("refund_amount")
    refunds = (
        _deduplicate_returns(returns)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("return_count"),
            F.sum(refund_amount).alias("refunded"),
            F.min(refund_amount).alias("least_refund"),
            F.min(parse_date("return_date")).alias("first_return_date"),
        )
    )
    exception_rules = {
        "refund_exceeds_revenue": round_to_cents("refunded")
        > round_to_cents("order_revenue"),
        "negative_refund": F.col("least_refund") < 0,
        "returned_before_ordered": F.col("first_return_date") < F.col("order_date"),
        "returned_unshipped": ~is_shipped().eqNullSafe(True),
    }
    finding = F.explode(matching_labels(exception_rules)).alias("finding")
    return orders.join(refunds, "order_id").select(
        "order_id", finding, "return_count", "refunded", "order_revenue"
    )
