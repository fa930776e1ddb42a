"""Tests for physical plan properties that results on small datasets would not reveal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from orderloom.operators.baskets import find_frequent_pairs
from orderloom.plans import products, sales
from orderloom.queries.inputs import silver_rows
from tests.shops import make_order, make_customer, write_tables
from tests.support import executed_plan, materialize_silver


@pytest.fixture(scope="module")
def silver(cluster, odd_shop) -> DataFrame:
    return materialize_silver(cluster, odd_shop)


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_large_feeds_are_joined_without_broadcasts_or_python_udfs(cluster, odd_shop):
    plan = executed_plan(sales.daily_sales(silver_rows(cluster, odd_shop)))
    assert not re.search("Broadcast|CartesianProduct|Python|SinglePartition", plan)


def test_orders_are_partially_deduplicated_before_single_shuffle_by_order_id(
    cluster, odd_shop
):
    plan = executed_plan(silver_rows(cluster, odd_shop))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert (
        len(re.findall(r"Exchange hashpartitioning\(order_id", plan)) == 2
    ), "one for orders, one for returns"


@pytest.mark.parametrize("resent", [0, 20_000])
def test_build_silver_imputes_median_discount_and_salts_skewed_customer(
    cluster, tmp_path, resent
):
    customer_ids = ["guest" if i % 3 == 0 else f"c{i}" for i in range(9000)]
    orders = [
        make_order(f"o{i}", "2024-01-01", customer, discount_pct=0.1)
        for i, customer in enumerate(customer_ids)
    ]
    orders += [make_order("storm", "2024-01-01", "c1", discount_pct=0.2)] * resent
    tables = {
        "feed_orders": [
            *orders,
            make_order("bare", "2024-01-01", "c1", discount_pct=None),
        ],
        "feed_customers": [make_customer(customer) for customer in set(customer_ids)],
        "feed_products": [("p1", "Thing", "A", None, 1.0, None, None)],
    }
    silver = silver_rows(cluster, write_tables(tmp_path, tables))
    rows = silver.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 9001 + bool(resent)
    assert [row.discount_pct for row in rows if row.order_id == "bare"] == [
        0.2 if resent else 0.1
    ]
    assert len({row.task for row in rows if row.customer_id == "guest"}) > 2


@pytest.mark.parametrize("plan", [products.abc_classes])
def test_ranking_and_history_outputs_span_multiple_partitions(silver, plan):
    assert max_partition_share(plan(silver)) < 0.5


def test_large_baskets_include_tile_in_join_key(cluster):
    basket_items = cluster.range(90).select(
        (F.col("id") % 3).alias("basket"), F.floor(F.col("id") / 3).alias("item")
    )
    assert re.search(
        r"Join\S* \[basket#\d+L?, tile#",
        executed_plan(find_frequent_pairs(basket_items, 2, tile_items=5)),
    )
