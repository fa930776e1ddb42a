"""Test that successive jobs on the same tables avoid data loss and unnecessary rewrites."""

from __future__ import annotations

import datetime
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from orderloom.jobs import bronze, customers, star
from orderloom.operators.joins import build_key_range_filter
from orderloom.plans.enrichment import enriched_orders
from orderloom.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    scope,
    create_local_df,
)
from orderloom.sources.feeds import CUSTOMERS, INPUT_SCHEMAS, ORDERS
from orderloom.sources.layout import ID_RANGE_COLUMN, with_id_range
from orderloom.streaming.ingest import ingest_files
from tests.shops import make_order, make_customer
from tests.support import executed_plan, local_path, collect_rows, table_files

NOON = datetime.datetime(2024, 6, 1, 12)


def bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_total_bytes_read()
    action()
    return get_total_bytes_read() - bytes_before


def make_serial_id_df(spark: SparkSession, count: int, schema, template: tuple):
    literal_columns = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(template[1:], schema[1:])
    ]
    return spark.range(count).select(
        F.format_string("ID-%08d", "id").alias(schema.names[0]), *literal_columns
    )


def test_rejects_batch_append_to_streaming_sink(small_landing, feeds, warehouse):
    ingest_files(
        f"{small_landing}/orders", warehouse, available_now=True
    ).awaitTermination()
    with pytest.raises(ValueError, match="written by a stream"):
        bronze.append_delivery(feeds.orders, 1, warehouse)


@pytest.mark.parametrize("partition_by", [[], ["id"]])
def test_failed_replace_preserves_existing_rows(spark, warehouse, partition_by):
    warehouse.replace(
        "t", spark.range(2).select(F.lit("old").alias("label"), "id"), partition_by
    )
    with pytest.raises(Exception, match="a task fails"):
        warehouse.replace(
            "t",
            spark.range(2).withColumn("x", F.raise_error("a task fails").cast("int")),
            partition_by,
        )
    assert sorted(collect_rows(warehouse.sql("SELECT * FROM t"))) == [
        ("old", 0),
        ("old", 1),
    ]


@pytest.mark.parametrize("max_ranges", [1, 8, 128])
def test_key_range_filter_matches_all_input_keys(spark, max_ranges):
    keys_df = create_local_df(
        spark,
        zip(["", "x", "é😀", *(f"ID-{n**3:08d}" for n in range(60))]),
        "key string",
    )
    assert (
        keys_df.filter(build_key_range_filter(keys_df, "key", max_ranges)).count() == 63
    )


def test_small_upsert_rewrites_only_affected_customer_files(spark, warehouse):
    customers.load_master(
        make_serial_id_df(spark, 20_000, CUSTOMERS, make_customer("")), warehouse
    )
    files_before = table_files(warehouse, customers.MASTER_TABLE)
    customer_ids = ["A", "ID-00001127", "ID-00009000", "Z"]
    updates = [
        (change_id, NOON, *make_customer(customer_id, "B2B"))
        for change_id, customer_id in enumerate(customer_ids)
    ]
    customers.upsert_edits(
        create_local_df(spark, updates, INPUT_SCHEMAS["customer_updates"]), warehouse
    )
    assert (
        len(files_before) == 18
        and len(files_before - table_files(warehouse, customers.MASTER_TABLE)) == 4
    )
    outcome_counts_df = customers.read_master(warehouse).groupBy("outcome").count()
    assert dict(collect_rows(outcome_counts_df)) == {
        "kept": 19_998,
        "updated": 2,
        "inserted": 2,
    }


def test_consecutive_ids_share_a_range_partition(spark):
    ranged_df = with_id_range(
        make_serial_id_df(spark, 30_000, ORDERS, make_order("", None)), "order_id"
    )
    assert (
        collect_rows(ranged_df.groupBy(ID_RANGE_COLUMN).count(), "count")
        == [(10_000,)] * 3
    )


def test_duplicate_dimension_key_fails_foreign_key_validation(feeds, warehouse):
    star.publish(feeds, warehouse)
    assert warehouse.read("dim_date").count() == 63 + 1
    warehouse.append("dim_product", warehouse.read("dim_product"))
    with pytest.raises(ValueError, match="exactly one row of dim_product"):
        star.validate_foreign_keys(warehouse)


def test_merge_hint_selects_sort_merge_join(feeds):
    assert "SortMergeJoin [customer_id" in executed_plan(
        enriched_orders(feeds, {"customer_id": "merge"})
    )
    assert "SortMergeJoin" not in executed_plan(enriched_orders(feeds))


def test_checkpointer_and_scope_delete_materialized_files(spark):
    checkpointer = IterationCheckpointer()
    with scope(spark):
        materialized_dfs = [
            checkpointer.advance(spark.range(1))[0],
            checkpointer.advance(spark.range(2))[0],
            materialize(spark.range(3)),
        ]
        files = [local_path(df.inputFiles()[0]) for df in materialized_dfs]
        assert [file.exists() for file in files] == [False, True, True]
    assert not any(file.exists() for file in files)
