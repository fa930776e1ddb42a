"""Product recommendations based on what other customers bought just before or after the same products.

A product's score for a customer is its share of all purchases plus its affinity to each product
the customer has bought. Affinities come from consecutive orders, so training is linear in the
number of orders and never self-joins a customer's full history.

A best seller has too many buyers and related products to join them all. Its weak affinities are
therefore only looked up where they can affect the ranking, as in the threshold algorithm (Fagin,
Lotem and Naor, 2001). The result is identical to scoring every product for every customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import safe_divide
from orderloom.models.holdout import HoldoutSplit, report_metrics
from orderloom.operators.joins import join_dimension
from orderloom.operators.late_lookup import join_dimension_across_shuffle
from orderloom.operators.lineup import DistributedWindow
from orderloom.operators.ranking import with_group_total
from orderloom.operators.selection import first_n_per_group
from orderloom.plans.affinity import purchase_transitions
from orderloom.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from orderloom.sources.warehouse import Warehouse

PURCHASE_KEY = ["customer_id", "product_id"]
# Smoothing prior added to a product's transition count, so a few chance transitions do not yield a strong affinity.
PRIOR_TRANSITIONS = 10
# Popularity ranks are generated in blocks of this size. Nearly all customers need only the first block.
RANK_BLOCK_SIZE = 1024
# Affinities read per product in the first pass. Each later pass multiplies the depth by this factor.
DEPTH = 16
CANDIDATES_PER_TASK = 2_000_000
# Affinities are summed as fixed-point integers at this scale, so ties do not depend on summation order.
AFFINITY_SCALE = 10**7

_SCORE_TERM_COLUMNS = [*PURCHASE_KEY, "share", "affinity"]


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's ``share`` of all distinct purchases and its zero-based popularity ``rank``."""
    window = DistributedWindow.of(
        purchases.groupBy("product_id").count(), [F.desc("count"), "product_id"]
    )
    ranked = window.ahead("rank").overall("purchases", "count").rows()
    return ranked.select(
        "product_id",
        "rank",
        safe_divide(F.col("count"), F.col("purchases")).alias("share"),
    )


def _count_transitions(orders: DataFrame) -> DataFrame:
    """Count consecutive purchases of each product pair in either order, with the total per source as ``steps``."""
    transitions = purchase_transitions(orders).filter(
        F.col("source") != F.col("target")
    )
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "product_id"
    )
    pair_counts = (
        transitions.select(both_directions).groupBy("source", "product_id").count()
    )
    return with_group_total(pair_counts, ["source"], "count", "steps")


def _compute_affinities(orders: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the share of a ``source`` product's transitions to each product beyond what popularity predicts.

    ``place`` is the zero-based rank of an affinity within its source, strongest first.
    """
    repeated_pairs = _count_transitions(orders).filter(F.col("count") > 1)
    with_popularity = join_dimension(
        repeated_pairs,
        popularity,
        ["product_id"],
        spread_by=["source"],
        keys_like=orders,
    )
    expected = F.col("steps") * F.col("share")
    affinity = (F.col("count") - 1 - expected - 2 * F.sqrt(expected)) / (
        F.col("steps") + PRIOR_TRANSITIONS
    )
    scaled_affinity = (affinity.cast("decimal(8,7)") * AFFINITY_SCALE).cast("bigint")
    positive = with_popularity.filter(affinity > 0).select(
        "source", "product_id", "share", scaled_affinity.alias("affinity")
    )
    return (
        DistributedWindow.of(positive, [F.desc("affinity"), "product_id"], ["source"])
        .ahead("place")
        .rows()
    )


def _popular_candidates(
    purchases: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``count`` they have not bought."""
    rank_limits = purchases.groupBy("customer_id").agg(
        (F.count("*") + count - 1).alias("last")
    )
    last_rank = F.col("last")

    def explode_ranks(blocks: DataFrame, start: Column) -> DataFrame:
        block = F.sequence(start, F.least(start + RANK_BLOCK_SIZE - 1, last_rank))
        return blocks.select("customer_id", F.explode(block).alias("rank"))

    later_blocks = (
        rank_limits.filter(last_rank >= RANK_BLOCK_SIZE)
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(RANK_BLOCK_SIZE), last_rank, F.lit(RANK_BLOCK_SIZE))
            ),
        )
        .repartition("customer_id", "start")
    )
    first_block = explode_ranks(rank_limits, F.lit(0)).join(
        F.broadcast(popularity.filter(F.col("rank") < RANK_BLOCK_SIZE)), "rank"
    )
    return first_block.unionByName(
        explode_ranks(later_blocks, F.col("start")).join(popularity, "rank")
    )


def _rank_top_products(terms: DataFrame, count: int, *carried: str) -> DataFrame:
    """Sum the score terms and keep each customer's top ``count`` products.

    A term with a null share marks an already purchased product, which is excluded.
    """
    aggregates = [
        F.max("share").alias("share"),
        F.zeroifnull(F.sum("affinity")).alias("affinity"),
    ]
    totals = terms.groupBy(*PURCHASE_KEY, *carried).agg(
        *aggregates, F.every(F.isnotnull("share")).alias("is_new")
    )
    scored = totals.filter("is_new").withColumn(
        "score", F.col("share") + F.col("affinity") / AFFINITY_SCALE
    )
    return first_n_per_group(
        scored, ["customer_id"], [F.desc("score"), "product_id"], count, "rank_no"
    )


def _all_score_terms(
    purchases: DataFrame, popularity: DataFrame, affinities: DataFrame, count: int
) -> DataFrame:
    """Return every score term for the given customers, distributed across tasks regardless of history size."""
    related = join_dimension(
        purchases.withColumnRenamed("product_id", "source"),
        affinities,
        ["source"],
        spread_by=["customer_id"],
    )
    candidates = related.unionByName(
        _popular_candidates(purchases, popularity, count), allowMissingColumns=True
    )
    return candidates.unionByName(purchases, allowMissingColumns=True)


def _head_score_terms(
    purchases: DataFrame,
    popularity: DataFrame,
    affinities: DataFrame,
    depth: int,
    count: int,
    num_partitions: int,
) -> DataFrame:
    """Return score terms for each source's top ``depth`` affinities and for the best sellers.

    Enough best sellers are included that ``count`` are new to the customer. A customer's ``slack``
    is an upper bound on what the remaining affinities could add to any single score.
    """

    def build_term(product: Column, share: Column, affinity: Column) -> Column:
        return F.struct(
            product.alias("product_id"),
            share.alias("share"),
            affinity.cast("bigint").alias("affinity"),
        )

    product, share, affinity, is_head = (
        *map(F.col, _SCORE_TERM_COLUMNS[1:]),
        F.col("place") < depth,
    )
    affinity_lists = affinities.groupBy("source").agg(
        F.collect_list(F.when(is_head, build_term(product, share, affinity))).alias(
            "related"
        ),
        F.max(F.when(~is_head, affinity)).alias("slack"),
    )
    with_affinities = join_dimension_across_shuffle(
        lambda df: df.repartition(num_partitions, "customer_id"),
        purchases,
        materialize(affinity_lists),
        "source",
        "left",
        spread_by=["customer_id"],
        keys_like=purchases,
    )
    customers = with_affinities.groupBy("customer_id").agg(
        F.collect_list(
            build_term(F.col("source"), F.lit(None).cast("double"), F.lit(0))
        ).alias("own"),
        F.flatten(F.collect_list("related")).alias("related"),
        F.zeroifnull(F.sum("slack")).alias("slack"),
    )
    terms_by_rank = F.sort_array(
        F.collect_list(
            F.struct("rank", build_term(product, share, F.lit(0)).alias("term"))
        )
    )["term"]
    best_sellers = (
        popularity.filter(F.col("rank") < RANK_BLOCK_SIZE + count)
        .agg(terms_by_rank)
        .scalar()
    )
    terms = F.concat("own", "related", F.slice(best_sellers, 1, F.size("own") + count))
    return customers.withColumn("terms", terms).select(
        "customer_id", "slack", F.inline_outer("terms")
    )


def _shortlist_candidates(
    terms: DataFrame, count: int, shortlist_size: int
) -> DataFrame:
    """Of a customer's top ``shortlist_size`` products by partial score, keep those that could reach the top ``count``.

    A customer is unresolved if the slack could move a product outside the shortlist into the top
    ``count``. Such customers get a single row with ``is_open`` set.
    """

    def score_at(rank: int) -> Column:
        return F.max(F.when(F.col("rank_no") == rank, F.col("score"))).over(
            Window.partitionBy("customer_id")
        )

    def can_reach_cutoff(score: Column) -> Column:
        # Add one fixed-point unit to allow for rounding error.
        upper_bound = score + (F.col("slack") + 1) / AFFINITY_SCALE
        return F.coalesce(
            (F.col("slack") > 0) & (upper_bound >= score_at(count)), F.lit(False)
        )

    is_candidate = (F.col("rank_no") <= count) | can_reach_cutoff(F.col("score"))
    flagged = _rank_top_products(terms, shortlist_size, "slack").withColumns(
        {
            "is_open": can_reach_cutoff(score_at(shortlist_size)),
            "is_close": is_candidate,
        }
    )
    should_keep = F.when(F.col("is_open"), F.col("rank_no") == 1).otherwise(
        F.col("is_close")
    )
    return flagged.filter(should_keep).select(
        *_SCORE_TERM_COLUMNS, (F.col("slack") > 0).alias("has_slack"), "is_open"
    )


def _tail_score_terms(
    candidates: DataFrame, purchases: DataFrame, tail_affinities: DataFrame
) -> DataFrame:
    """Return the score terms that ``tail_affinities`` contribute to the shortlisted candidates."""
    sources = join_dimension(
        purchases,
        tail_affinities.select("source").distinct(),
        ["source"],
        "semi",
        spread_by=["customer_id"],
    )
    pairs = (
        candidates.filter("has_slack")
        .select(*PURCHASE_KEY)
        .join(sources, "customer_id")
    )
    return join_dimension(
        pairs, tail_affinities, ["source", "product_id"], spread_by=["customer_id"]
    ).select(*_SCORE_TERM_COLUMNS)


def _candidate_score_terms(
    purchases: DataFrame, popularity: DataFrame, affinities: DataFrame, count: int
) -> DataFrame:
    """Return all score terms for each customer's shortlist, rescoring unresolved customers at a greater depth."""
    pending = purchases.withColumnRenamed("product_id", "source")
    pending_count = purchases.count()
    depth = DEPTH
    results = []
    while True:
        shortlist_size = count + 1 + depth // 4
        num_partitions = max(
            pending_count * depth // CANDIDATES_PER_TASK,
            purchases.sparkSession.sparkContext.defaultParallelism,
        )
        terms = _head_score_terms(
            pending, popularity, affinities, depth, shortlist_size, num_partitions
        )
        shortlist, unresolved_count = materialize_with_metric(
            _shortlist_candidates(terms, count, shortlist_size), F.count_if("is_open")
        )
        candidates = shortlist.filter(~F.col("is_open"))
        results.append(candidates.select(*_SCORE_TERM_COLUMNS))
        tail_affinities, tail_count = materialize_with_count(
            affinities.filter(F.col("place") >= depth).drop("place")
        )
        if tail_count:
            results.append(_tail_score_terms(candidates, pending, tail_affinities))
        if not unresolved_count:
            return reduce(DataFrame.union, results)
        pending, pending_count = materialize_with_count(
            pending.join(shortlist.filter("is_open"), "customer_id", "semi")
        )
        depth *= DEPTH


def recommend(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` highest-scoring products each customer has not bought, ranked from 1.

    A product with no affinity to a customer's purchases is scored on popularity alone, so only
    related products and best sellers need to be considered. Each customer is scored in a single
    task unless they have more than ``RANK_BLOCK_SIZE`` products, as a guest account does.
    """
    purchases = materialize(orders.select(*PURCHASE_KEY).distinct())
    popularity = materialize(_compute_popularity(purchases))
    affinities = materialize(_compute_affinities(orders, popularity))
    hot_customers = materialize(
        purchases.groupBy("customer_id")
        .count()
        .filter(F.col("count") > RANK_BLOCK_SIZE)
        .drop("count")
    )
    skewed, regular = (
        join_dimension(
            purchases, hot_customers, ["customer_id"], how, spread_by=PURCHASE_KEY
        )
        for how in ("semi", "anti")
    )
    ranked = _rank_top_products(
        _candidate_score_terms(regular, popularity, affinities, count).repartition(
            "customer_id"
        ),
        count,
    )
    ranked = ranked.unionByName(
        _rank_top_products(
            _all_score_terms(skewed, popularity, affinities, count), count
        )
    )
    return ranked.select("customer_id", "rank_no", "product_id", "score")


def recommend_and_test(
    silver: DataFrame, warehouse: Warehouse, days: int = 90, count: int = 5
) -> DataFrame:
    """Recommend with the last ``days`` held out, and report how many customers then bought a recommended product."""
    split = HoldoutSplit.of(
        silver.select("order_id", "order_date", *PURCHASE_KEY), days
    )
    recommendations = materialize(recommend(split.past, count))
    hits = recommendations.join(
        split.future.select(*PURCHASE_KEY).distinct(), PURCHASE_KEY
    )
    customer_count = recommendations.agg(F.count_if(F.col("rank_no") == 1)).scalar()
    metrics = hits.agg(F.count_distinct("customer_id").alias("hits")).withColumn(
        "customers", customer_count
    )
    report_metrics(warehouse, "recommendations", metrics.first().asDict())
    return recommendations
