"""Tests comparing the distributed operators with native Spark windows and joins or brute-force results."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from orderloom.operators.calendar import count_rolling_active_keys
from orderloom.operators.graph import connected_components, page_rank
from orderloom.operators.joins import (
    SaltPlan,
    join_as_of,
    join_dimension,
    prefilter_dimension,
)
from orderloom.operators.lineup import DistributedWindow
from orderloom.operators.ranking import exact_quantile, with_group_total, with_ntile
from orderloom.operators.selection import (
    first_n_per_group,
    leaders_per_group,
    sample_by_key,
)
from orderloom.runtime.scratch import materialize, create_local_df
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_rows,
    session_with_settings,
)

GROUPED_VALUES = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "b", "hot", "hot"]), st.none() | st.integers(-3, 3)
    ),
    max_size=40,
)


def make_grouped_df(session, pairs):
    return create_local_df(
        session,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "id int, team string, value int",
    )


@pytest.mark.parametrize("group", [[], ["team"]])
@given(pairs=GROUPED_VALUES)
def test_distributed_window_matches_native_window(cluster, group, pairs):
    df = make_grouped_df(cluster, pairs)
    order_by = [F.desc_nulls_last("value"), "id"]
    distributed_window = (
        DistributedWindow.of(df, order_by, group)
        .ahead("better", ties=["value"])
        .ahead("before", "value")
        .overall("whole", "value")
        .previous("previous", F.col("value"))
        .following("following", F.col("value"))
    )
    window = Window.partitionBy(*group).orderBy(*order_by)
    expected = df.select(
        "*",
        (F.rank().over(Window.partitionBy(*group).orderBy(order_by[0])) - 1).cast(
            "bigint"
        ),
        F.zeroifnull(
            F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.zeroifnull(F.sum("value").over(Window.partitionBy(*group))),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    assert_same_rows(distributed_window.rows(), expected)


def test_distributed_window_spreads_tied_rows_across_partitions(cluster):
    df = cluster.range(4000).withColumn("value", F.lit(1))
    ranked_df = (
        DistributedWindow.of(df, ["value", "id"], ["value"]).ahead("ahead").rows()
    )
    assert ranked_df.filter("ahead != id").isEmpty()
    assert (
        ranked_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 2400
    )


@given(pairs=GROUPED_VALUES, tiles=st.integers(1, 5))
def test_with_ntile_matches_native_ntile(cluster, pairs, tiles):
    df = make_grouped_df(cluster, pairs)
    expected = df.withColumn(
        "tile", F.ntile(tiles).over(Window.partitionBy("team").orderBy("value", "id"))
    )
    assert_same_rows(with_ntile(df, ["value", "id"], tiles, "tile", ["team"]), expected)


def test_group_totals_treat_null_as_a_group(cluster):
    df = make_grouped_df(cluster, [(None, 1), (None, 2), ("a", None), ("b", 4)])
    totals = with_group_total(df, ["team"], "value", "sum")
    assert sorted(collect_rows(totals, "id", "sum")) == list(enumerate([3, 3, None, 4]))


@pytest.mark.parametrize("max_collected", [1, 100])
@pytest.mark.parametrize(
    "values",
    [
        [],
        [None, math.nan],
        [4.0, 1.0, None, 3.0, math.nan, 2.0],
        [1.0, 5.0, 5.0, 5.0, 9.0],
    ],
)
def test_exact_quantile_returns_lower_median(cluster, values, max_collected):
    valid_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    median = exact_quantile(
        create_local_df(cluster, zip(values), "value double"),
        "value",
        Fraction(1, 2),
        max_collected,
    )
    assert median == (
        valid_values[(len(valid_values) - 1) // 2] if valid_values else None
    )


def make_skewed_facts(session):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(
        F.nullif(F.col("id") % 500, F.lit(1))
    )
    return session.range(6000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_native_join(cluster, how):
    dimension = create_local_df(
        cluster,
        [(7, "x"), (7, "y"), (2, "z"), (None, "n"), (900, "u")],
        "key bigint, label string",
    )
    facts = make_skewed_facts(cluster)
    assert_same_rows(
        join_dimension(facts, dimension, ["key"], how, spread_by=["id"]),
        facts.join(dimension, "key", how),
    )


def test_join_dimension_spreads_hot_key_across_partitions(cluster):
    facts = make_skewed_facts(cluster)
    dimension = cluster.range(500).toDF("key")
    assert len(SaltPlan.for_keys(facts, ["key"]).pieces) == 1
    joined = join_dimension(facts, dimension, ["key"], spread_by=["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined.collect() if row.key == 7}) > 2


def test_join_dimension_broadcasts_only_below_threshold(spark, cluster):
    for session, expect_broadcast in ((spark, True), (cluster, False)):
        joined = join_dimension(
            make_skewed_facts(session),
            session.range(500).toDF("key"),
            ["key"],
            spread_by=["id"],
        )
        assert ("BroadcastHashJoin" in executed_plan(joined)) == expect_broadcast


def test_large_dimension_is_prefiltered_only_for_small_fact_table(spark):
    session = session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    )
    dimension = session.range(1000).toDF("key")
    small_facts = create_local_df(session, [(3,), (3,), (None,), (-1,)], "key bigint")
    assert collect_rows(prefilter_dimension(dimension, small_facts, "key")) == [(3,)]
    assert (
        prefilter_dimension(dimension, make_skewed_facts(session), "key") is dimension
    )


def test_as_of_join_matches_latest_change_on_or_before_day(spark):
    df = create_local_df(
        spark, [("a", 1), ("a", 2), ("a", 5), ("a", 6), ("b", 9)], "key string, day int"
    )
    changes = create_local_df(
        spark,
        [("a", 2, "x"), ("a", 4, "y"), ("a", 6, None)],
        "key string, day int, label string",
    )
    actual = collect_rows(
        join_as_of(df, changes, "key", "day", "change"), "day", "change.label"
    )
    assert sorted(actual) == [(1, None), (2, "x"), (5, "y"), (6, None), (9, None)]


@pytest.mark.parametrize("choose", [first_n_per_group, leaders_per_group])
def test_group_limit_is_applied_before_shuffle(spark, choose):
    plan = executed_plan(choose(make_skewed_facts(spark), ["key"], ["id"], 2, "place"))
    assert "Partial" in plan.partition("Exchange")[2].partition("WindowGroupLimit")[2]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(20_000)
    sample = collect_rows(sample_by_key(df, ["id"], 0.01, 1000, seed=1))
    assert abs(len(sample) - 200) <= 50
    assert (
        collect_rows(sample_by_key(df.repartition(7), ["id"], 0.01, 20, seed=1))
        == sample[:20]
    )
    assert collect_rows(sample_by_key(df, ["id"], 0.01, 20, seed=2)) != sample[:20]


@given(
    events=st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 25)), min_size=1, max_size=40
    )
)
def test_rolling_active_keys_match_brute_force(spark, events):
    def to_date(offset: int) -> datetime.date:
        return datetime.date(2024, 2, 20) + datetime.timedelta(offset)

    df = create_local_df(
        spark, [(key, to_date(offset)) for key, offset in events], "key int, day date"
    )
    offsets = [offset for _, offset in events]
    expected = [
        (
            to_date(day),
            *[
                len({key for key, offset in events if 0 <= day - offset < window})
                for window in (99, 1, 7)
            ],
        )
        for day in range(min(offsets), max(offsets) + 1)
    ]
    assert_same_rows(
        count_rolling_active_keys(df, "key", "day", {"today": 1, "week": 7}), expected
    )


def test_sparse_calendar_does_not_fill_gap_to_outlier_date(spark):
    first = datetime.date(2024, 1, 25)
    month_end = datetime.date(2024, 1, 31)
    outlier = datetime.date(9999, 12, 30)
    df = create_local_df(spark, [(1, first), (2, outlier)], "key int, day date")
    counts = count_rolling_active_keys(
        df, "key", "day", {"today": 1, "week": 7}, sparse=True
    )
    assert_same_rows(
        counts, [(first, 1, 1, 1), (month_end, 1, 0, 1), (outlier, 2, 1, 1)]
    )


@pytest.fixture(scope="module")
def baskets() -> dict[int, list[int]]:
    rng = random.Random(1)
    small_baskets = {
        n: sorted({int(rng.expovariate(0.3)) % 12 for _ in range(rng.randint(1, 6))})
        for n in range(80)
    }
    return {
        **small_baskets,
        80: list(range(40)),
        81: list(range(5, 40)),
        82: list(range(0, 40, 2)),
    }


def make_basket_items(session, baskets):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return materialize(create_local_df(session, rows, "basket int, item int"))


@pytest.mark.parametrize(("min_baskets", "tile_items"), [(2, 256), (3, 4), (5, 3)])
def test_frequent_pairs_match_brute_force(cluster, baskets, min_baskets, tile_items):
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(
            make_basket_items(cluster, baskets), min_baskets, tile_items
        ),
        expected,
    )


def test_frequent_itemsets_match_brute_force(cluster, baskets):
    candidates = [
        subset for size in range(2, 13) for subset in combinations(range(12), size)
    ]
    counts = {
        subset: sum(set(subset) <= set(items) for items in baskets.values())
        for subset in candidates
    }
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 4]
    assert max(len(subset) for subset, _ in expected) > 3
    assert_same_rows(
        find_frequent_itemsets(make_basket_items(cluster, baskets), 4), expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = range(300)
    star = range(1000, 1200)
    cycle = (2000, 2001, 2002)
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        *combinations(cycle, 2),
        (5, 5),
        (1, 0),
    ]
    labels = connected_components(
        create_local_df(spark, edges, "source int, target int")
    )
    components = labels.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in components.collect()) == [
        list(chain),
        list(star),
        list(cycle),
    ]


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_page_rank_matches_reference_power_iteration(request, session):
    session = request.getfixturevalue(session)
    rng = random.Random(2)
    nodes = range(12)
    weights = Counter(
        (rng.choice([0, 0, 0, *range(9)]), rng.randrange(10)) for _ in range(60)
    )
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / 12)
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / 12)
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = create_local_df(session, rows, "source int, target int, weight int")
    assert_same_rows(
        page_rank(
            create_local_df(session, zip(nodes), "node int"), edges, iterations=7
        ),
        list(scores.items()),
    )
