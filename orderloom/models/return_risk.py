"""Predict the probability that an order is returned."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_text
from orderloom.models.holdout import HoldoutSplit, report_classifier, train_and_score
from orderloom.runtime.scratch import materialize
from orderloom.sources.warehouse import Warehouse

MODEL_NAME = "return_risk"
CATEGORICAL_FEATURES = ("category", "payment_method", "status", "segment")
NUMERIC_FEATURES = ("discount_pct", "days_to_ship")


def with_features(orders: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Feature hashing handles null and unseen categories without a vocabulary."""
    inputs = {
        **{f"_{name}": normalize_text(name) for name in CATEGORICAL_FEATURES},
        "_discount": F.when(F.col("discount_pct").between(0, 1), F.col("discount_pct")),
        "_unshipped": F.isnull("days_to_ship"),
        "_delay": F.log1p(F.greatest("days_to_ship", F.lit(0))),
    }
    hasher = FeatureHasher(
        numFeatures=4096, inputCols=list(inputs), outputCol="features"
    )
    return hasher.transform(orders.withColumns(inputs)).drop(*inputs)


def score_recent_orders(
    silver: DataFrame, warehouse: Warehouse, days: int = 180
) -> DataFrame:
    """Score orders from the last ``days`` with a logistic regression trained on all earlier orders."""
    split = HoldoutSplit.of(
        silver.select(
            "order_id",
            "order_date",
            "is_returned",
            *CATEGORICAL_FEATURES,
            *NUMERIC_FEATURES,
        ),
        days,
    )
    # Collapse orders with identical features and label into one weighted example, so they add no training cost.
    grouped = split.past.groupBy(
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
        F.col("is_returned").cast("double").alias("label"),
    )
    training = with_features(materialize(grouped.agg(F.count("*").alias("weight"))))
    scored = train_and_score(
        training, with_features(split.future), warehouse, MODEL_NAME
    )
    # Duplicate product or customer IDs produce multiple rows per order.
    orders = materialize(
        scored.groupBy("order_id", "is_returned").agg(
            F.avg(MODEL_NAME).alias(MODEL_NAME)
        )
    )
    report_classifier(orders, "is_returned", warehouse, MODEL_NAME)
    return orders
