"""Maintain the customer master table and orphan orders awaiting late-arriving customer records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_dimension, prefilter_dimension
from orderloom.operators.lineup import DistributedWindow
from orderloom.plans.cleansing import cleanse_orders
from orderloom.plans.dimensions import latest_edits, numbered
from orderloom.runtime.scratch import scope, staged
from orderloom.sources.feeds import CUSTOMERS
from orderloom.sources.layout import ID_RANGE_COLUMN, SHARD_COLUMN, with_shard
from orderloom.sources.warehouse import Warehouse

MASTER_TABLE = "customer_master"
# Lower-bound id of each range partition of the master table, except the first.
MASTER_BOUNDS_TABLE = "customer_master_bounds"
PARKED_ORDERS_TABLE = "parked_orders"
RELEASED_ORDERS_TABLE = "released_orders"


def load_master(customers: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the master table with the feed deduplicated by id, keeping the row that sorts first.

    The table is range-partitioned by id. Partition count and size both scale with the square root of the row count.
    """
    with scope(warehouse.spark):
        numbered_df = numbered(customers.select(*CUSTOMERS.names), "number")
        range_size = 8 * math.isqrt(numbered_df.count() + 1)
        master_df = numbered_df.select(
            *CUSTOMERS.names,
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(None).cast("bigint").alias("change_id"),
            F.lit("kept").alias("outcome"),
            F.floor(F.col("number") / range_size).cast("int").alias(ID_RANGE_COLUMN),
        )
        warehouse.replace(MASTER_TABLE, master_df, [ID_RANGE_COLUMN])
        warehouse.replace(
            MASTER_BOUNDS_TABLE,
            numbered_df.filter(F.col("number") % range_size == 0).select("customer_id"),
        )


def _with_range_partition(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the range partition column: the number of bounds less than or equal to the row's id."""
    bounds = warehouse.read(MASTER_BOUNDS_TABLE).withColumn("bound", F.lit(1))
    window = DistributedWindow.of(
        df.unionByName(bounds, allowMissingColumns=True),
        ["customer_id", F.asc_nulls_last("bound")],
    )
    assigned_df = (
        window.ahead(ID_RANGE_COLUMN, "bound")
        .rows()
        .filter(F.isnull("bound"))
        .drop("bound")
    )
    return assigned_df.withColumn(ID_RANGE_COLUMN, F.col(ID_RANGE_COLUMN).cast("int"))


def upsert_edits(edits: DataFrame, warehouse: Warehouse) -> None:
    """Upsert each customer's latest edit into the master table.

    Each row records its last applied edit, so merges are idempotent and order-independent. Only
    partitions with changes are rewritten.
    """
    edit_version = F.struct("changed_at", "change_id")
    master_df = warehouse.read(MASTER_TABLE).select(
        "customer_id", edit_version.alias("stored_edit"), "outcome"
    )
    current_versions = prefilter_dimension(master_df, edits, "customer_id")
    changes = (
        latest_edits(edits)
        .join(current_versions, "customer_id", "left")
        .filter(F.isnull("stored_edit") | (edit_version > F.col("stored_edit")))
        .withColumn(
            "outcome",
            F.when(F.col("outcome") != "inserted", "updated").otherwise("inserted"),
        )
        .drop("stored_edit")
    )
    with scope(warehouse.spark), staged(
        _with_range_partition(changes, warehouse)
    ) as staged_changes:
        warehouse.merge(MASTER_TABLE, staged_changes, ["customer_id"])


def read_master(warehouse: Warehouse) -> DataFrame:
    """Read the current customer profiles with their edit timestamp and outcome (kept, updated or inserted)."""
    return warehouse.read(MASTER_TABLE).select(
        *CUSTOMERS.names, "changed_at", "outcome"
    )


def park_orphan_orders(
    orders: DataFrame, customers: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the parked orders with cleansed orders that match no customer, excluding those already released."""
    customer_ids = customers.select("customer_id").distinct()
    orphans = join_dimension(
        cleanse_orders(orders),
        customer_ids,
        ["customer_id"],
        "anti",
        spread_by=["order_id"],
        keys_like=orders,
    )
    if warehouse.has(RELEASED_ORDERS_TABLE):
        orphans = orphans.join(
            warehouse.read(RELEASED_ORDERS_TABLE), "order_id", "anti"
        )
    warehouse.replace(
        PARKED_ORDERS_TABLE, with_shard(orphans, "customer_id"), [SHARD_COLUMN]
    )


def release_orders(edits: DataFrame, warehouse: Warehouse) -> None:
    """Move parked orders for the customers in ``edits`` to the released orders table.

    Orders are appended to the released table, if absent, before being deleted from the parked table.
    A run that fails between the two steps can be retried without losing or duplicating orders.
    """
    first_seen = edits.groupBy("customer_id").agg(
        F.min("changed_at").cast("date").alias("known_since")
    )
    with staged(
        join_dimension(
            warehouse.read(PARKED_ORDERS_TABLE),
            first_seen,
            ["customer_id"],
            spread_by=["order_id"],
        )
    ) as matched_df:
        warehouse.ensure(RELEASED_ORDERS_TABLE, matched_df.drop(SHARD_COLUMN).schema)
        warehouse.append(
            RELEASED_ORDERS_TABLE,
            matched_df.drop(SHARD_COLUMN).join(
                warehouse.read(RELEASED_ORDERS_TABLE), "order_id", "anti"
            ),
        )
        warehouse.merge(
            PARKED_ORDERS_TABLE,
            matched_df.drop("known_since").limit(0),
            ["order_id"],
            outdated=matched_df,
        )


def get_recovery_status(warehouse: Warehouse) -> DataFrame:
    """Return every order that was ever parked, with its release status and wait time in days."""
    orders = warehouse.read(RELEASED_ORDERS_TABLE).unionByName(
        warehouse.read(PARKED_ORDERS_TABLE), allowMissingColumns=True
    )
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        F.isnotnull("known_since").alias("released"),
        "known_since",
        F.datediff("known_since", "order_date").alias("days_waited"),
    )
