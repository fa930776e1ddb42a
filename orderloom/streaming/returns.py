"""Match a stream of returns to a stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import parse_date
from orderloom.plans.cleansing import has_keys
from orderloom.sources.layout import ID_RANGE_COLUMN, with_id_range
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.sinks import state_sized_for, update_table

MATCHES_TABLE = "return_matches"


def match_returns(
    orders: DataFrame,
    returns: DataFrame,
    warehouse: Warehouse,
    available_now: bool = False,
    expected_id_count: int = 0,
) -> StreamingQuery:
    """Maintain ``return_matches``: one row per returned order id, with the order details received so far.

    The streams are unioned into one small aggregate per order id. A stream-stream join would instead
    keep every row in state and pair all versions of an order with all its returns.

    The state partition count is fixed on first start, sized for ``expected_id_count`` order ids.
    """
    order_events = orders.filter(has_keys()).select(
        "order_id",
        F.lit(False).alias("is_return"),
        parse_date("order_date").alias("order_date"),
    )
    return_events = returns.filter(F.isnotnull("order_id")).select(
        "order_id",
        F.lit(True).alias("is_return"),
        parse_date("return_date").alias("return_date"),
    )
    matches = (
        order_events.unionByName(return_events, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.count_if("is_return").alias("return_rows"),
            F.min("return_date").alias("first_return_date"),
            F.bool_or(~F.col("is_return")).alias("order_seen"),
            F.max("order_date").alias("order_date"),
        )
        .filter(F.col("return_rows") > 0)
        .withColumn("days_to_return", F.datediff("first_return_date", "order_date"))
    )
    # Derive the partition from the immutable order id, so each batch reads only the partitions it updates.
    output_df = with_id_range(matches, "order_id")
    warehouse.ensure(MATCHES_TABLE, output_df.schema, [ID_RANGE_COLUMN])
    with state_sized_for(warehouse.spark, expected_id_count):
        return update_table(
            output_df,
            warehouse,
            MATCHES_TABLE,
            lambda df: warehouse.merge(MATCHES_TABLE, df, ["order_id"]),
            available_now,
        )


def read_return_matches(warehouse: Warehouse) -> DataFrame:
    """Read the matches written by ``match_returns``."""
    return warehouse.read(MATCHES_TABLE).drop(ID_RANGE_COLUMN)
