"""Exact frequent pair and frequent itemset mining.

The input is a materialized DataFrame of distinct (``basket``, ``item``) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_dimension, prefilter_dimension
from orderloom.operators.selection import first_n_per_group
from orderloom.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
)
from orderloom.runtime.sizing import shuffle_partitions

TILE_ITEMS = 256


def _frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Find the pairs ``item_a < item_b`` that occur together in at least ``min_support`` baskets.

    The result includes the basket count of each pair (``shared``) and of each of its items.

    Generating all pairs is quadratic in the size of the largest basket, such as a guest account's.
    This uses the prefix filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006)
    instead. Each item defers its ``min_support - 1`` largest baskets, which are too few to make
    a pair frequent, so every frequent pair also occurs in a basket that was not deferred. Two
    items that defer the same basket are never paired in it; that basket is counted afterwards by
    intersecting their short deferred lists. The largest baskets therefore generate no pairs.
    """
    if min_support < 2:
        raise ValueError("a shared pair needs at least two baskets")
    basket_sizes = materialize(
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("width"))
        .filter(F.col("width") > 1)
    )
    members = join_dimension(basket_items, basket_sizes, ["basket"], spread_by=["item"])
    largest_baskets = first_n_per_group(
        members, ["item"], [F.desc("width"), "basket"], min_support - 1, "place"
    )
    deferred_baskets = largest_baskets.groupBy("item").agg(
        F.collect_list("basket").alias("aside")
    )
    items = materialize(
        deferred_baskets.join(_frequent_items(basket_items, min_support), "item")
    )

    members = join_dimension(
        members, items, ["item"], spread_by=["basket"], keys_like=basket_items
    )
    pairs = _prune_candidate_pairs(
        _generate_cooccurrences(members, tile_items)
        .groupBy("item_a", "item_b")
        .count(),
        items,
    )
    for side, other_side in ("ab", "ba"):
        item_stats = items.toDF(*[f"{name}_{side}" for name in items.columns])
        keys = basket_items.withColumnRenamed("item", f"item_{side}")
        pairs = join_dimension(
            pairs,
            item_stats,
            [f"item_{side}"],
            spread_by=[f"item_{other_side}"],
            keys_like=keys,
        )
    support = F.col("count") + F.size(F.array_intersect("aside_a", "aside_b"))
    return pairs.select(
        "item_a", "item_b", support.alias("shared"), "baskets_a", "baskets_b"
    ).filter(F.col("shared") >= min_support)


def _prune_candidate_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Prune pairs counted only once (the majority), which are frequent only if both items deferred the same baskets."""
    signatures = items.select("item", F.xxhash64(F.sort_array("aside")).alias("list"))
    shared_signatures = signatures.groupBy("list").count().filter(F.col("count") > 1)
    matching_items = materialize(
        join_dimension(
            signatures, shared_signatures, ["list"], "semi", spread_by=["item"]
        ).select("item")
    )
    single_count_pairs = pairs.filter(F.col("count") == 1)
    for side in ("item_a", "item_b"):
        single_count_pairs = prefilter_dimension(
            single_count_pairs, matching_items.toDF(side), side
        )
    return pairs.filter(F.col("count") > 1).unionByName(single_count_pairs)


def _generate_cooccurrences(members: DataFrame, tile_items: int) -> DataFrame:
    """Emit one row per basket and item pair, unless both items deferred that basket.

    Baskets are split into tiles of about ``tile_items`` items to distribute pair generation across tasks.
    """
    is_deferred = F.array_contains("aside", F.col("basket"))
    tile_count = F.ceil(F.col("width") / tile_items)
    tile = F.pmod(F.xxhash64("item"), tile_count)
    tiles = materialize(
        members.groupBy(
            "basket", tile.alias("tile"), tile_count.alias("tile_count")
        ).agg(
            F.collect_list(F.when(~is_deferred, F.col("item"))).alias("active"),
            F.collect_list(F.when(is_deferred, F.col("item"))).alias("passive"),
        )
    )
    probes = tiles.filter(F.size("active") > 0).select(
        "basket",
        F.explode(F.sequence(F.lit(0), F.col("tile_count") - 1)).alias("tile"),
        F.col("active").alias("probes"),
    )
    probe = F.col("probe")
    return (
        probes.repartition(shuffle_partitions(tiles.sparkSession), "basket", "tile")
        .join(tiles, ["basket", "tile"])
        .select(F.explode("probes").alias("probe"), "active", "passive")
        .select(
            probe,
            F.explode(
                F.concat(F.filter("active", lambda item: item > probe), "passive")
            ).alias("partner"),
        )
        .select(
            F.least(probe, "partner").alias("item_a"),
            F.greatest(probe, "partner").alias("item_b"),
        )
    )


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find every set of two or more ``items`` in at least ``min_support`` baskets, with its ``baskets`` count.

    Each pass extends the frequent itemsets by one item, rarest items first. A row in a pass holds
    a frequent itemset and the items that may still extend it in some baskets. These rows stay in a
    DataFrame, so unlike a prefix tree they do not need to fit in a single task's memory.
    """
    sorted_items = _frequent_items(basket_items, min_support).orderBy("baskets", "item")
    items = materialize(
        sorted_items.select("item", F.monotonically_increasing_id().alias("item_no"))
    )
    # Keep only frequent items, and collapse identical baskets into one weighted row.
    extensions = (
        join_dimension(basket_items, items, ["item"], spread_by=["basket"])
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item_no")).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("weight"), F.min(F.xxhash64("basket")).alias("origin"))
        .select("*", F.posexplode("rest").alias("index", "set_no"))
    )
    itemsets = items.select(
        F.col("item_no").alias("set_no"), F.array("item").alias("items")
    )
    results = []
    checkpointer = IterationCheckpointer()
    while True:
        suffix = F.slice("rest", F.col("index") + 2, F.size("rest"))
        extendable, _ = checkpointer.advance(
            extensions.filter(F.col("index") + 1 < F.size("rest")).select(
                F.col("set_no").alias("parent"),
                suffix.alias("rest"),
                "weight",
                "origin",
            )
        )
        candidates = extendable.select(
            "*", F.posexplode("rest").alias("index", "item_no")
        )
        itemsets, itemset_count = materialize_with_count(
            candidates.groupBy("parent", "item_no")
            .agg(F.sum("weight").alias("baskets"))
            .filter(F.col("baskets") >= min_support)
            .join(itemsets.select(F.col("set_no").alias("parent"), "items"), "parent")
            .join(items, "item_no")
            .withColumns(
                {
                    "items": F.array_append("items", F.col("item")),
                    "set_no": F.monotonically_increasing_id(),
                }
            )
        )
        results.append(itemsets.select(F.sort_array("items").alias("items"), "baskets"))
        # A larger frequent itemset would have at least three frequent subsets of this size.
        if itemset_count < 3:
            return reduce(DataFrame.union, results)
        join_keys = ["parent", "item_no"]
        extensions = join_dimension(
            candidates,
            itemsets.select(*join_keys, "set_no"),
            join_keys,
            spread_by=["origin"],
        )
