"""Tests for shuffle volume when tables exceed the broadcast threshold. All test data is synthetic."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from orderloom.models import recommendations
from orderloom.operators.baskets import find_frequent_pairs
from orderloom.operators.graph import page_rank
from orderloom.operators.joins import prefilter_dimension, anti_join_keys
from orderloom.plans import products
from orderloom.queries import catalogue, sql
from orderloom.runtime import sizing
from orderloom.runtime.scratch import materialize, create_local_df
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import returns
from tests.shops import make_order, write_tables
from tests.support import (
    assert_same_rows,
    local_path,
    collect_rows,
    run_sql,
    session_with_settings,
    collect_shuffle_stats,
    materialize_silver,
)

ORDER_COUNT = 3000


@pytest.fixture
def tight(spark) -> SparkSession:
    """Return a session whose broadcast threshold fits a few keys or part of the catalogue, but no full table."""
    return session_with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"})


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    rng = random.Random(0)
    noon = datetime.datetime(2024, 6, 1, 12)

    def make_order_row(n: int) -> tuple:
        day = (
            None if n % 97 == 0 else f"2024-0{rng.randint(1, 4)}-{rng.randint(10, 28)}"
        )
        product_id = None if n % 89 == 0 else f"p{int(310 * rng.random() ** 3)}"
        return make_order(
            f"o{n}",
            day,
            f"c{rng.randrange(610)}",
            product_id,
            discount_pct=rng.choice([None, 0.0, 0.1]),
        )

    def make_customer_row(n: int, city: str | None) -> tuple:
        return (
            f"c{n}",
            f"Buyer {n}",
            f"{n}@example.org",
            city,
            None,
            "X",
            "2020-01-01",
            "B2C",
        )

    def make_product_row(n: int, price: float | None) -> tuple:
        return (
            f"p{n}",
            f"Thing {n}" if n % 7 else None,
            f"K{n % 3}",
            None,
            price,
            1.0,
            "s1",
        )

    def make_return_row(n: int) -> tuple:
        return (f"r{n}", f"o{n}", "2024-05-01", None, 1.0)

    tables = {
        "feed_orders": [
            make_order_row(n) for n in (*range(ORDER_COUNT), *range(0, ORDER_COUNT, 20))
        ],
        "feed_customers": [make_customer_row(n, "Old Town") for n in (*range(600), 5)],
        "feed_products": [make_product_row(n, n + 0.5) for n in (*range(300), 1, 290)],
        "feed_returns": [make_return_row(n) for n in range(0, ORDER_COUNT, 9)],
        "order_updates": [
            (n, n % 2, noon, *make_order_row(n * 31)) for n in range(120)
        ],
        "return_updates": [(n, 1, noon, *make_return_row(n * 53)) for n in range(60)],
        "customer_updates": [
            (n, noon, *make_customer_row(n * 11, rng.choice([None, "Old Town", "New"])))
            for n in range(56)
        ],
        "product_reload": [
            make_product_row(n, None if n % 40 == 30 else n + 0.5)
            for n in (*range(295), 1, 305)
        ],
        "erasure_requests": [(n, noon, f"c{n * 50}") for n in range(14)],
    }
    return write_tables(tmp_path_factory.mktemp("large"), tables)


@contextmanager
def shuffled_by(*writes: str) -> Iterator[list[tuple[dict[str, str], int]]]:
    """Record ``collect_shuffle_stats`` for every DataFrame written through the named ``DataFrameWriter`` methods."""
    shuffle_stats = []

    def with_shuffle_stats(original_write):
        def wrapper(writer, *args, **kwargs):
            shuffle_stats.extend(collect_shuffle_stats(writer._df.select("*")))
            return original_write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method_name in writes:
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_shuffle_stats(getattr(DataFrameWriter, method_name)),
            )
        yield shuffle_stats


def count_shuffled_rows(
    shuffle_stats: list[tuple[dict[str, str], int]], *required_columns: str
) -> int:
    return sum(
        count
        for columns, count in shuffle_stats
        if set(required_columns) <= set(columns)
    )


def assert_query_matches_sql(
    session: SparkSession, query_name: str, data_dir: str
) -> None:
    assert_same_rows(
        catalogue()[query_name](session, data_dir),
        run_sql(sql.statement(query_name), data_dir)[1],
    )


@pytest.mark.parametrize("depth", [16, 3])
def test_recommendations_are_exact_without_join_fanout_on_popular_products(
    tight, monkeypatch, depth
):
    monkeypatch.setattr(recommendations, "DEPTH", depth, raising=False)
    rng = random.Random(0)
    day = datetime.date(2024, 1, 1)
    histories = [[f"hub{n % 2}", f"p{n // 2}"] * rng.randint(4, 12) for n in range(80)]
    histories += [
        rng.sample(["hub0", "hub1", f"p{n % 40}", f"q{n % 9}"], rng.randint(1, 3))
        for n in range(100)
    ]
    histories += [[f"hub{n % 2}"] for n in range(1000)]
    rows = [
        (f"{n}-{i:02d}", day, f"c{n}", item)
        for n, items in enumerate(histories)
        for i, item in enumerate(items)
    ]
    schema = "order_id string, order_date date, customer_id string, product_id string"
    orders = materialize(create_local_df(tight, rows, schema))
    with shuffled_by("parquet") as shuffle_stats:
        recommended = materialize(recommendations.recommend(orders))

    popularity = materialize(
        recommendations._compute_popularity(
            orders.select(*recommendations.PURCHASE_KEY).distinct()
        )
    )
    shares = dict(collect_rows(popularity, "product_id", "share"))
    affinities = defaultdict(Counter)
    expected = []
    for row in recommendations._compute_affinities(orders, popularity).collect():
        affinities[row.source][row.product_id] = row.affinity
    assert (
        max(count for _, count in shuffle_stats)
        < sum(len(affinities[item]) for items in histories for item in set(items)) / 3
    )
    for n, purchased in enumerate(map(set, histories)):
        scores = {
            item: shares[item]
            + sum(affinities[source][item] for source in purchased) / 10**7
            for item in set(shares) - purchased
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:5]
        expected += [
            (f"c{n}", rank, item, scores[item])
            for rank, item in enumerate(top_items, 1)
        ]
    assert_same_rows(recommended, expected)


def test_dimension_is_prefiltered_when_keys_exceed_broadcast_threshold(tight):
    dimension, facts = (materialize(tight.range(0, 50_000, step)) for step in (1, 50))
    filtered_df = prefilter_dimension(dimension, facts, "id")
    assert count_shuffled_rows(collect_shuffle_stats(filtered_df), "id") == 0
    assert (
        set(facts.collect()) <= set(filtered_df.collect())
        and filtered_df.count() < 2000
    )


@pytest.mark.parametrize("step", [2, 20])
def test_merge_with_many_keys_replaces_only_matching_rows(tight, step):
    warehouse = Warehouse.fresh(tight)
    key = F.nullif("id", F.lit(0)).alias("key")
    target_df = tight.range(20_000).select(
        key, F.lit("old").alias("value"), (F.col("id") % 3).alias("part")
    )
    warehouse.replace("things", target_df.union(target_df), ["part"])
    is_updated = F.zeroifnull("key") % step == 0
    updates_df = materialize(
        target_df.filter(is_updated).withColumn("value", F.lit("new"))
    )
    warehouse.merge("things", updates_df, ["key"], gather=False)
    assert_same_rows(
        warehouse.read("things"),
        target_df.union(target_df).filter(~is_updated).union(updates_df),
    )


def test_single_occurrence_pairs_are_pruned_before_lookup_joins(tight):
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(500), 8)) for _ in range(600)] + [[500, 501]] * 5
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pairs = find_frequent_pairs(
        materialize(create_local_df(tight, rows, "basket long, item long")), 5
    )
    counts = Counter((a, b) for items in baskets for a in items for b in items if a < b)
    assert (
        count_shuffled_rows(collect_shuffle_stats(pairs), "item_b", "aside_a")
        < len(counts) / 10
    )
    assert_same_rows(
        pairs.select("item_a", "item_b", "shared"),
        [(*pair, n) for pair, n in counts.items() if n >= 5],
    )


def test_page_rank_iterations_do_not_shuffle_string_ids(tight):
    edges = create_local_df(
        tight,
        [("a", "b", 1), ("b", "a", 1)],
        "source string, target string, weight long",
    )
    with shuffled_by("parquet") as shuffle_stats:
        ranked_df = page_rank(
            edges.select(F.col("source").alias("node")), edges, iterations=2
        )
    assert "string" not in shuffle_stats[-1][0].values()
    assert_same_rows(ranked_df, [("a", 0.5), ("b", 0.5)])


@pytest.fixture
def without_sorting_writes(monkeypatch) -> None:
    """Reject Parquet writes that pass ``partitionBy``, which makes each task sort all its rows in memory first."""
    original_write = DataFrameWriter.parquet

    def write_unpartitioned(writer, path, mode=None, partitionBy=None):
        assert not partitionBy
        original_write(writer, path, mode)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_unpartitioned)


def test_anti_join_avoids_shuffling_dropped_rows(tight):
    df = materialize(tight.range(20_000).withColumn("value", F.col("id") * 2))
    unmatched_df = anti_join_keys(df, materialize(tight.range(0, 20_000, 20)))
    assert count_shuffled_rows(collect_shuffle_stats(unmatched_df), "value") < 500
    assert_same_rows(unmatched_df, df.filter("id % 20 != 0"))


def test_product_performance_shuffles_history_only_for_top_products(tight, shop):
    silver = materialize_silver(tight, shop)
    shuffle_stats = collect_shuffle_stats(products.product_performance(silver))
    assert (
        count_shuffled_rows(shuffle_stats, "product_name", "product_revenue")
        < products.monthly_product_revenue(silver).count() / 2
    )


def test_overwrite_partitions_limits_input_split_size_for_sorting(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SORTED_SPLIT_BYTES", 40_000, raising=False)
    session = session_with_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "0",
        },
    )
    warehouse = Warehouse.fresh(session)
    original_max_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    df = session.range(8000).selectExpr(
        "md5(string(id)) AS value", "0 AS task", "id % 8 AS part"
    )
    table_df = warehouse.replace("things", df, ["part"])
    warehouse.overwrite_partitions(
        "things", table_df.withColumn("task", F.spark_partition_id()), gather=False
    )
    rows_per_task = [
        count for _, count in warehouse.read("things").groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 8000 and max(rows_per_task) <= 2000
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


def get_compression_codecs(df) -> set[str]:
    footers = [pq.read_metadata(local_path(file)) for file in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }
