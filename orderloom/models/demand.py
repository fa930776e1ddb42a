"""Daily order forecasts per category, using exponential smoothing with multiplicative day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import safe_divide
from orderloom.models.holdout import HoldoutSplit, report_metrics
from orderloom.operators.joins import join_null_safe
from orderloom.runtime.scratch import materialize
from orderloom.sources.warehouse import Warehouse

HALF_LIFE_DAYS = 14
# Pseudo-count for smoothing each category's day-of-week profile towards the global profile.
PRIOR_ORDERS = 500


def forecast(daily_orders: DataFrame, as_of_date: Column, days: int) -> DataFrame:
    """Forecast the next ``days`` from ``orders`` per category and ``order_date`` through ``as_of_date``.

    The ``flat_orders`` column is the baseline forecast: the category's historical daily mean.
    """
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    age = F.datediff(as_of_date, "order_date")
    weekday_totals = [
        F.sum(F.when(F.weekday("order_date") == day, F.col("orders")).otherwise(0))
        for day in range(7)
    ]
    count_aggs = [
        F.sum("orders").alias("orders"),
        F.array(*weekday_totals).alias("by_weekday"),
    ]
    decayed_orders = F.sum(F.col("orders") * F.pow(decay, age)).alias("recent_orders")
    category_stats = daily_orders.groupBy("category").agg(*count_aggs, decayed_orders)
    global_stats = daily_orders.agg(
        F.struct(*count_aggs, (F.max(age) + 1).alias("days"))
    )
    # Days without orders count as zero, so the weights of all days form a geometric series.
    level = F.col("recent_orders") * (1 - decay) / (1 - F.pow(decay, "shop.days"))
    weekday = F.weekday("forecast_date")
    global_share = (F.col("shop.by_weekday")[weekday] + 1) / (F.col("shop.orders") + 7)
    weekday_share = (F.col("by_weekday")[weekday] + PRIOR_ORDERS * global_share) / (
        F.col("orders") + PRIOR_ORDERS
    )
    return (
        category_stats.withColumn("shop", global_stats.scalar())
        .withColumn(
            "forecast_date",
            F.explode(
                F.sequence(F.date_add(as_of_date, 1), F.date_add(as_of_date, days))
            ),
        )
        .select(
            "category",
            "forecast_date",
            (level * 7 * weekday_share).alias("predicted_orders"),
            safe_divide(F.col("orders"), F.col("shop.days")).alias("flat_orders"),
        )
    )


def forecast_and_test(
    silver: DataFrame, warehouse: Warehouse, days: int = 28
) -> DataFrame:
    """Backtest the forecast on the last ``days`` and return predicted and actual order counts."""
    split = HoldoutSplit.of(
        silver.groupBy("category", "order_date").agg(F.count("*").alias("orders")), days
    )
    actual = split.future.withColumnsRenamed(
        {"order_date": "forecast_date", "orders": "actual_orders"}
    )
    predicted = forecast(split.past, split.cutoff, days)
    joined = join_null_safe(predicted, actual, ["category", "forecast_date"], "left")
    backtest = materialize(joined.fillna({"actual_orders": 0}))
    metrics = backtest.agg(
        F.sum("actual_orders").alias("actual_orders"),
        F.sum(F.abs(F.col("predicted_orders") - F.col("actual_orders"))).alias(
            "absolute_error"
        ),
        F.sum(F.abs(F.col("flat_orders") - F.col("actual_orders"))).alias(
            "flat_absolute_error"
        ),
    )
    report_metrics(warehouse, "demand_forecast", metrics.first().asDict())
    return backtest.select(
        "category", "forecast_date", "actual_orders", "predicted_orders"
    )
