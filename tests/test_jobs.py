"""Test how batch jobs update stored tables after reruns, interruptions and late-arriving data."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from orderloom.jobs import bronze, customers, gold, medallion
from orderloom.plans.cleansing import cleanse_orders
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.feeds import INPUT_SCHEMAS, ORDERS, read_input
from orderloom.sources.warehouse import Warehouse
from tests.shops import NAN, make_order, make_customer
from tests.support import assert_same_rows, local_path, collect_rows, table_files


def test_deduplication_is_independent_of_row_order(spark):
    versions = [
        make_order("o", None, customer="a"),
        make_order("o", "2024-01-02", customer="b", quantity=None),
        make_order("o", "2024-01-02", customer="b", quantity=3, discount_pct=0.3),
        make_order("o", "2024-01-02", customer="b", quantity=3, discount_pct=NAN),
        make_order("o", "2024-01-01", customer="a", discount_pct=0.2),
        make_order("o", "2024-05-05", customer=None, discount_pct=0.9),
        make_order("p", "2024-01-01", discount_pct=0.2),
    ]
    for rows in (versions, versions[::-1]):
        cleansed_df = cleanse_orders(
            create_local_df(spark, rows, ORDERS).repartition(3)
        ).filter("order_id = 'o'")
        assert collect_rows(cleansed_df, "customer_id", "quantity", "discount_pct") == [
            ("b", 3, 0.2)
        ]


def test_discounts_are_not_imputed_when_all_are_missing(spark):
    orders_df = create_local_df(
        spark,
        [
            make_order("a", None, discount_pct=NAN),
            make_order("b", None, discount_pct=None),
        ],
        ORDERS,
    )
    assert collect_rows(cleanse_orders(orders_df), "discount_pct") == [(None,), (None,)]


def test_every_order_row_is_either_valid_or_quarantined(spark, odd_shop, warehouse):
    orders_df = read_input(spark, odd_shop, "feed_orders")
    invalid_df = bronze.quarantine_invalid_orders(orders_df, warehouse)
    assert_same_rows(
        invalid_df.drop("broken_rules").union(warehouse.read("valid_orders")), orders_df
    )


def test_resume_rebuilds_only_missing_or_corrupt_tables(
    spark, small_landing, warehouse
):
    medallion.refresh(small_landing, warehouse, stop_after=gold.CUSTOMER_ANALYTICS.name)
    intact_files = {
        table: table_files(warehouse, table) for table in medallion.TABLES[:6]
    }
    for file in table_files(warehouse, gold.CUSTOMER_ANALYTICS.name):
        (
            local_path(warehouse.folder_of(gold.CUSTOMER_ANALYTICS.name)) / file
        ).write_bytes(b"")

    restarted_warehouse = Warehouse.open(
        spark, f"{warehouse.database}_restarted", warehouse.location
    )
    medallion.resume(f"{small_landing}/is_not_read_again", restarted_warehouse)
    assert {
        table: table_files(restarted_warehouse, table) for table in intact_files
    } == intact_files
    expected = [
        (13, None),
        (6, None),
        (6, None),
        (4, None),
        (8, 400.0),
        (6, 400.0),
        (5, 400.0),
        (6, 396.0),
    ]
    assert_same_rows(
        collect_rows(medallion.compute_table_metrics(restarted_warehouse)),
        [(t, *metrics) for t, metrics in zip(medallion.TABLES, expected)],
    )


def test_refresh_overwrites_tables_from_previous_input(
    small_landing, warehouse, tmp_path
):
    medallion.refresh(small_landing, warehouse)
    medallion.refresh(str(tmp_path), warehouse)
    assert set(
        collect_rows(
            medallion.compute_table_metrics(warehouse), "row_count", "revenue_total"
        )
    ) == {(0, None)}


def test_customer_upsert_is_idempotent_and_independent_of_batch_order(spark, odd_shop):
    updates_df = read_input(spark, odd_shop, "customer_updates")
    results = []
    is_early = F.col("change_id") < 100
    for batches in (
        [updates_df],
        [updates_df.filter(~is_early), updates_df.filter(is_early), updates_df],
    ):
        warehouse = Warehouse.fresh(spark)
        customers.load_master(read_input(spark, odd_shop, "feed_customers"), warehouse)
        for batch_df in batches:
            customers.upsert_edits(batch_df, warehouse)
        results.append(customers.read_master(warehouse))
    assert_same_rows(*results)


def test_orphan_order_release_is_idempotent(spark, feeds, warehouse):
    orders_df = create_local_df(
        spark,
        [
            make_order("a", "2024-01-01", "late"),
            make_order("b", "2024-01-01", "never"),
            make_order("c", None),
        ],
        ORDERS,
    )
    updates = [
        (n, datetime.datetime(2024, 1, 5 - n, 23), *make_customer("late"))
        for n in range(2)
    ]
    for _ in range(2):
        customers.park_orphan_orders(orders_df, feeds.customers, warehouse)
        customers.release_orders(
            create_local_df(spark, updates, INPUT_SCHEMAS["customer_updates"]),
            warehouse,
        )
    assert collect_rows(warehouse.read(customers.PARKED_ORDERS_TABLE), "order_id") == [
        ("b",)
    ]
    status = collect_rows(
        customers.get_recovery_status(warehouse), "order_id", "released", "days_waited"
    )
    assert sorted(status) == [("a", True, 3), ("b", False, None)]
