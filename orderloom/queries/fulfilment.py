"""Payment, shipping and returns queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_decimals_to_double
from orderloom.plans import conversion, returns, shipping
from orderloom.queries.inputs import silver_rows
from orderloom.sources.feeds import read_input


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, shipped and returned orders, with conversion percentages."""
    return conversion.funnel(silver_rows(spark, data_dir))


def funnel_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order funnel for each payment method."""
    return conversion.funnel(silver_rows(spark, data_dir), ["payment_method"])


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's order count and percentage of all orders, in descending order."""
    return cast_decimals_to_double(conversion.payment_mix(silver_rows(spark, data_dir)))


def payment_conversion_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of payment method, category and segment with shipping and return outcomes."""
    return conversion.outcome_association(silver_rows(spark, data_dir))


def shipping_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of shipping time per country and category."""
    return shipping.shipping_percentiles(silver_rows(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and revenue of orders awaiting shipment per trading day and category."""
    return cast_decimals_to_double(shipping.open_backlog(silver_rows(spark, data_dir)))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of order status transitions."""
    return shipping.status_transitions(read_input(spark, data_dir, "feed_orders"))


def category_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order return rate per category."""
    return cast_decimals_to_double(
        returns.category_return_rate(silver_rows(spark, data_dir))
    )


def net_revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue, refunds and net revenue per order month and category."""
    return cast_decimals_to_double(
        returns.net_revenue(
            silver_rows(spark, data_dir), read_input(spark, data_dir, "feed_returns")
        )
    )


def return_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return reasons and time to return per category."""
    return returns.return_reasons(
        silver_rows(spark, data_dir), read_input(spark, data_dir, "feed_returns")
    )


def refund_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with an excess or negative refund, a return without a shipment, or a return before the order date."""
    returns_df = read_input(spark, data_dir, "feed_returns")
    return cast_decimals_to_double(
        returns.refund_exceptions(silver_rows(spark, data_dir), returns_df)
    )
