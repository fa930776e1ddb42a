"""Test approximate and sampling queries against exact results and their documented error bounds."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderloom.plans import affinity, estimates
from orderloom.queries import products
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.feeds import ORDERS
from tests.shops import NAN, make_order
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_rows,
    materialize_silver,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def silver(request, spark, odd_shop):
    return materialize_silver(
        spark, odd_shop if request.param == "odd" else get_data_dir("sf0.01")
    )


def assert_quantile(
    value: float, sorted_values: list[float], quantile: float, rank_error: float
) -> None:
    """Assert that ``value`` occurs in ``sorted_values`` at a rank within tolerance of the target quantile."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = rank_error * len(sorted_values) + 1
    target_rank = quantile * len(sorted_values)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_discount_quantiles_exclude_missing_values_and_null_keys(spark):
    rng = random.Random(0)
    discounts = sorted(rng.gauss(0, 1) for _ in range(20_000))
    excluded_rows = [
        make_order("o", None, discount_pct=missing) for missing in (NAN, None)
    ]
    excluded_rows.append(make_order(None, None, discount_pct=9.0))
    rows = [
        make_order("o", None, discount_pct=discount) for discount in discounts
    ] + excluded_rows * 2000
    actual = collect_rows(
        estimates.discount_quantiles(create_local_df(spark, rows, ORDERS))
    )
    assert [row[:2] for row in actual] == [
        (percentile, 20_000) for percentile in (5, 25, 50, 75, 95)
    ]
    for percentile, _, discount in actual:
        assert_quantile(discount, discounts, percentile / 100, 0.01)
    null_quantiles_df = estimates.discount_quantiles(
        create_local_df(spark, excluded_rows, ORDERS)
    )
    assert set(collect_rows(null_quantiles_df, "value_count", "discount")) == {
        (0, None)
    }


def test_order_value_quantiles_are_observed_values_within_rank_error(silver):
    groups = defaultdict(list)
    priced_df = silver.dropna(subset="order_revenue")
    for *group_key, value in collect_rows(
        priced_df, "order_year", "order_month", "category", "order_revenue"
    ):
        groups[tuple(group_key)].append(value)
    for *group_key, count, p50, p90, p99 in collect_rows(
        estimates.order_value_quantiles(silver)
    ):
        values = sorted(groups.pop(tuple(group_key)))
        assert count == len(values)
        for value, quantile in ((p50, 0.5), (p90, 0.9), (p99, 0.99)):
            assert_quantile(value, values, quantile, 0.001)
    assert not groups


def test_merged_buyer_sketches_approximate_distinct_counts(silver):
    buyers = defaultdict(list)
    for category, order_date, customer_id in collect_rows(
        silver.dropna(subset="order_date"), "category", "order_date", "customer_id"
    ):
        for period in (order_date[:7], order_date[:4], "all"):
            buyers[category, period].append(customer_id)
    estimates_df = estimates.buyers_by_period(estimates.daily_buyer_sketches(silver))
    for category, period, order_count, estimate in collect_rows(estimates_df):
        customer_ids = buyers.pop((category, period))
        assert order_count == len(customer_ids)
        assert estimate >= 1 and abs(estimate - len(set(customer_ids))) <= max(
            0.05 * len(set(customer_ids)), 2
        )
    assert not buyers


@pytest.mark.parametrize(
    "arrange",
    [
        sorted,
        lambda keys: sorted(keys, reverse=True),
        lambda keys: random.Random(0).sample(keys, len(keys)),
    ],
)
def test_detects_heavy_hitters_in_any_row_order(cluster, arrange):
    counts = Counter(
        {
            "hot": 20_000,
            "heavy": 1200,
            "": 1500,
            "half": 599,
            **{f"k{n}": 1 for n in range(34_701)},
        }
    )
    keys = [*arrange(list(counts.elements())), *[None] * 2000]
    df = create_local_df(cluster, zip(keys), "key string").withColumn(
        "nothing", F.lit(None).cast("string")
    )
    actual = collect_rows(
        estimates.heavy_hitters(df, ["key", "nothing"], one_in=len(keys) // 1200)
    )
    assert sorted(row[:2] for row in actual) == [
        ("key", ""),
        ("key", "heavy"),
        ("key", "hot"),
    ]
    assert all(abs(estimate - counts[key]) <= 600 for _, key, estimate in actual)


def test_product_sample_is_about_one_percent_of_classified_products(spark):
    classified = set(collect_rows(products.abc_products(spark, get_data_dir("sf0.01"))))
    sample = collect_rows(products.abc_product_sample(spark, get_data_dir("sf0.01")))
    assert len(set(sample) & classified) == len(sample) > 0
    assert (
        abs(len(sample) - len(classified) / 100) <= 1 + math.sqrt(len(classified)) / 2
    )


def test_next_purchase_rank_matches_pagerank_on_consecutive_orders(spark, odd_shop):
    silver = materialize_silver(spark, odd_shop)
    dated_df = silver.dropna(subset="order_date")
    orders = sorted(
        set(
            collect_rows(
                dated_df, "customer_id", "order_date", "order_id", "product_id"
            )
        )
    )
    edges = Counter(
        (a[3], b[3])
        for a, b in zip(orders, orders[1:])
        if a[0] == b[0] and a[3] != b[3]
    )
    nodes = {row[3] for row in orders}
    in_weights = Counter()
    out_weights = Counter()
    for (source, target), weight in edges.items():
        out_weights[source] += weight
        in_weights[target] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes - set(out_weights))
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in edges.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    assert_same_rows(
        affinity.next_purchase_rank(silver),
        [(node, in_weights[node], scores[node]) for node in nodes],
    )
