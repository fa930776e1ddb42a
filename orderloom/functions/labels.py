"""Expressions that map metrics to report labels."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as shipped.
SHIPPED_STATUSES = ("Shipped", "Delivered")
# Minimum days since the last order for a customer to be at risk of churn.
CHURN_DAYS = 90


def bucket_label(
    value: Column, upper_bounds: Mapping[str, Column | Decimal | float], default: str
) -> Column:
    """Label ``value`` with the first bucket whose upper bound it does not exceed, else ``default`` (also for null)."""
    buckets = [F.when(value <= bound, label) for label, bound in upper_bounds.items()]
    return F.coalesce(*buckets, F.lit(default))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    # Unlike array_compact, array_remove preserves codegen for the conditions.
    labels = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.array_remove(F.array(*labels), "")


def is_shipped() -> Column:
    """Return whether an order has shipped, or null if its status is null."""
    return F.col("status").isin(*SHIPPED_STATUSES)


def churn_columns(as_of: Column, churn_days: int = CHURN_DAYS) -> dict[str, Column]:
    """Return columns for the days from ``last_order_date`` to ``as_of`` and the resulting churn signal."""
    inactive_days = F.datediff(as_of, "last_order_date")
    return {
        "days_since_last_order": inactive_days,
        "churn_signal": F.when(inactive_days >= churn_days, "At Risk").otherwise(
            "Active"
        ),
    }
