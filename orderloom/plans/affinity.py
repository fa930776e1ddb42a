"""Market basket and purchase sequence analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import safe_divide
from orderloom.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from orderloom.operators.graph import page_rank
from orderloom.operators.lineup import DistributedWindow
from orderloom.plans.enrichment import filter_dated_orders
from orderloom.runtime.scratch import materialize


def _build_baskets(silver_df: DataFrame, item_column: str) -> tuple[DataFrame, int]:
    """Return distinct (basket, item) rows, with one basket per customer, and the number of baskets."""
    baskets_df = materialize(
        silver_df.select("customer_id", item_column)
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )
    return baskets_df, baskets_df.select("basket").distinct().count()


def co_purchased_pairs(silver_df: DataFrame, min_buyers: int = 5) -> DataFrame:
    """Return product pairs with at least ``min_buyers`` buyers in common, along with their lift."""
    baskets_df, customer_count = _build_baskets(silver_df, "product_id")
    pairs_df = find_frequent_pairs(baskets_df, min_buyers).toDF(
        "product_a", "product_b", "shared_buyers", "buyers_a", "buyers_b"
    )
    lift_denominator = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return pairs_df.withColumn(
        "lift",
        safe_divide(F.col("shared_buyers") * float(customer_count), lift_denominator),
    )


def frequent_subcategory_itemsets(
    silver_df: DataFrame, min_buyers: int = 20, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return all subcategory itemsets that meet both ``min_buyers`` and ``min_support``."""
    baskets_df, customer_count = _build_baskets(silver_df, "subcategory")
    return find_frequent_itemsets(
        baskets_df, max(min_buyers, math.ceil(min_support * customer_count))
    ).select(
        F.col("items").alias("subcategories"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("buyers"),
        safe_divide(F.col("baskets"), F.lit(customer_count)).alias("support"),
    )


def purchase_transitions(silver_df: DataFrame) -> DataFrame:
    """Pair each dated row's product (``target``) with the customer's previous product (``source``).

    Duplicate rows of an order sort next to each other, so they only add self-transitions.
    """
    orders_df = filter_dated_orders(silver_df).select(
        "customer_id", "order_date", "order_id", "product_id"
    )
    customer_window = DistributedWindow.of(
        orders_df, ["order_date", "order_id"], ["customer_id"]
    )
    transitions_df = customer_window.previous("source", F.col("product_id")).rows()
    return transitions_df.select("source", F.col("product_id").alias("target"))


def next_purchase_rank(silver_df: DataFrame) -> DataFrame:
    """Rank products by PageRank on a graph with an edge from each purchase to the customer's next."""
    transitions_df = materialize(
        purchase_transitions(silver_df)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    is_edge = F.col("source") != F.col("target")
    incoming_weight = F.sum(F.when(is_edge, F.col("weight")).otherwise(0))
    nodes_df = transitions_df.groupBy(F.col("target").alias("node")).agg(
        incoming_weight.alias("incoming")
    )
    return page_rank(nodes_df, transitions_df.filter(is_edge)).withColumnRenamed(
        "node", "product_id"
    )
