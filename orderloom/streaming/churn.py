"""Track each customer's latest activity and churn signal from the order stream.

Nearly every micro-batch touches every partition of a per-customer table, and any batch may move inactive
customers to At Risk. Each batch therefore only appends its customers' first and last order dates, and the
signal is computed at read time. Duplicates do not affect min and max, so replaying a batch is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import parse_date
from orderloom.functions.labels import CHURN_DAYS, churn_columns
from orderloom.plans.cleansing import has_keys
from orderloom.sources.layout import SHARD_COLUMN, with_shard
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.sinks import for_each_batch

ACTIVITY_TABLE = "customer_activity"


def _order_date_ranges(activity: DataFrame) -> DataFrame:
    return activity.groupBy("customer_id").agg(
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def track_activity(
    orders: DataFrame,
    warehouse: Warehouse,
    available_now: bool = False,
    compact_every: int = 100,
) -> StreamingQuery:
    """Append to ``customer_activity``, compacting it to one row per customer every ``compact_every`` batches."""
    order_date = parse_date("order_date")
    activity = orders.filter(has_keys()).select(
        "customer_id",
        order_date.alias("first_order_date"),
        order_date.alias("last_order_date"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            ACTIVITY_TABLE, with_shard(_order_date_ranges(batch_df), "customer_id")
        )
        if (batch_id + 1) % compact_every == 0:
            existing_df = warehouse.read(ACTIVITY_TABLE)
            warehouse.replace_partitions(
                ACTIVITY_TABLE,
                with_shard(_order_date_ranges(existing_df), "customer_id"),
                existing_df,
            )

    warehouse.ensure(
        ACTIVITY_TABLE, with_shard(activity, "customer_id").schema, [SHARD_COLUMN]
    )
    return for_each_batch(
        activity.dropna(), warehouse, ACTIVITY_TABLE, write_batch, available_now
    )


def read_churn_signals(warehouse: Warehouse, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return each customer's churn signal as of the latest order date across all customers."""
    activity = warehouse.read(ACTIVITY_TABLE)
    return _order_date_ranges(activity).withColumns(
        churn_columns(activity.agg(F.max("last_order_date")).scalar(), churn_days)
    )
