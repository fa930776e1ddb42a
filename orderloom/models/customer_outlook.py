"""Customer churn prediction and spend forecasting.

Both models train on the period ending at the cutoff, with features computed as of its start and
labels taken from activity during it. They then score customers using features as of the cutoff.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import safe_divide, decimal_sum
from orderloom.models.holdout import (
    MIN_EXAMPLES,
    HoldoutSplit,
    report_metrics,
    report_classifier,
    train_and_score,
)
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import materialize
from orderloom.sources.warehouse import Warehouse

RECENT_DAYS = (30, 90, 180, 365)
# Pseudo-count for smoothing each customer's average order value towards the global average.
PRIOR_ORDERS = 5


def _build_snapshot(orders: DataFrame, as_of_date: Column) -> DataFrame:
    """Aggregate each customer's history through ``as_of_date``, plus ``later_orders`` and ``later_spend`` after it."""
    age = F.col("age")
    is_historical = age >= 0
    return (
        orders.withColumn("age", F.datediff(as_of_date, "order_date"))
        .groupBy("customer_id")
        .agg(
            F.count_if(is_historical).alias("orders"),
            F.min(F.when(is_historical, age)).alias("idle_days"),
            F.max(age).alias("tenure_days"),
            *[
                F.count_if(is_historical & (age < days)).alias(f"orders_{days}d")
                for days in RECENT_DAYS
            ],
            F.zeroifnull(
                decimal_sum(F.when(is_historical, F.col("order_revenue")))
            ).alias("spend"),
            F.count_if(~is_historical).alias("later_orders"),
            F.zeroifnull(
                decimal_sum(F.when(~is_historical, F.col("order_revenue")))
            ).alias("later_spend"),
        )
        .filter(F.col("orders") > 0)
    )


def _with_features(snapshot: DataFrame) -> DataFrame:
    count_cols = [
        "orders",
        "idle_days",
        "tenure_days",
        *[f"orders_{days}d" for days in RECENT_DAYS],
    ]
    # Expected number of orders since the customer's last one, at their historical order rate.
    overdue_orders = (
        F.col("idle_days")
        * F.col("orders")
        / (F.col("tenure_days") - F.col("idle_days") + RECENT_DAYS[1])
    )
    features = {
        **{f"_{name}": F.log1p(name) for name in count_cols},
        "_overdue": F.log1p(overdue_orders),
        "_idle_years": F.col("idle_days") / 365,
    }
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        snapshot.withColumns(features)
    )


def _with_rate_features(snapshot: DataFrame) -> DataFrame:
    """Add features that do not grow with the order count, and the log order count as the ``exposure`` offset."""
    features = {
        **{
            f"_share_{days}d": F.col(f"orders_{days}d") / F.col("orders")
            for days in RECENT_DAYS
        },
        **{f"_{name}": F.log1p(name) for name in ("idle_days", "tenure_days")},
        "_rarity": 1 / F.col("orders"),
    }
    featurized = snapshot.withColumns({**features, "exposure": F.log("orders")})
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        featurized
    )


def _build_snapshots(silver: DataFrame, days: int) -> list[DataFrame]:
    """Build the training snapshot (``days`` before the cutoff) and the scoring snapshot (at the cutoff).

    The training snapshot excludes orders after the cutoff to prevent leakage.
    """
    split = HoldoutSplit.of(
        silver.select("customer_id", "order_date", "order_revenue"), days
    )
    snapshots = [
        _build_snapshot(split.past, F.date_sub(split.cutoff, days)),
        _build_snapshot(split.orders, split.cutoff),
    ]
    return run_concurrently(silver.sparkSession, materialize, snapshots)


def churn_risk(silver: DataFrame, warehouse: Warehouse, days: int = 90) -> DataFrame:
    """Return each customer's churn probability and actual outcome, where churn means no orders in the last ``days``."""
    train_df, test_df = map(_with_features, _build_snapshots(silver, days))
    churned = F.col("later_orders") == 0
    labelled = train_df.withColumns(
        {"label": churned.cast("double"), "weight": F.lit(1)}
    )
    scored = train_and_score(labelled, test_df, warehouse, "churn_risk")
    customers = materialize(
        scored.select("customer_id", churned.alias("churned"), "churn_risk")
    )
    report_classifier(customers, "churned", warehouse, "churn_risk")
    return customers


def spend_forecast(
    silver: DataFrame, warehouse: Warehouse, days: int = 90
) -> DataFrame:
    """Return each customer's predicted and actual spend over the last ``days``.

    The forecast is the order count predicted by a Poisson regression, times the customer's average
    order value. The regression models new orders per historical order, so it does not need to
    extrapolate for shared accounts with thousands of orders.
    """
    train_df, test_df = map(_with_rate_features, _build_snapshots(silver, days))
    buyer_count, mean_orders = train_df.agg(
        F.count_if(F.col("later_orders") > 0), F.avg("later_orders")
    ).first()
    if buyer_count < MIN_EXAMPLES:
        predictions = test_df.withColumn("prediction", F.lit(mean_orders or 0.0))
    else:
        estimator = GeneralizedLinearRegression(
            labelCol="later_orders",
            family="poisson",
            offsetCol="exposure",
            regParam=1e-3,
            tol=1e-3,
        )
        predictions = estimator.fit(train_df).transform(test_df)
    global_avg_order_value = test_df.agg(
        safe_divide(F.sum("spend"), F.sum("orders"))
    ).scalar()
    smoothed_order_value = (F.col("spend") + PRIOR_ORDERS * global_avg_order_value) / (
        F.col("orders") + PRIOR_ORDERS
    )
    forecast = F.col("prediction") * F.greatest(smoothed_order_value, F.lit(0.0))
    customers = materialize(
        predictions.select(
            "customer_id",
            F.col("later_spend").alias("actual_spend"),
            forecast.alias("predicted_spend"),
        )
    )
    metrics = customers.agg(
        F.count("*").alias("rows"),
        F.sum("actual_spend").alias("actual_total"),
        F.sum("predicted_spend").alias("predicted_total"),
        F.avg(F.abs(F.col("predicted_spend") - F.col("actual_spend"))).alias(
            "mean_absolute_error"
        ),
    )
    report_metrics(warehouse, "spend_forecast", metrics.first().asDict())
    return customers
