"""End-to-end pipeline tests on thirteen raw orders, with manually calculated expected values."""

from __future__ import annotations

import datetime

import pytest

from orderloom.jobs import bronze, gold, medallion
from orderloom.plans import products, returns, sales
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.warehouse import Warehouse
from tests.support import collect_rows


@pytest.fixture(scope="module")
def layers(spark, small_landing) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    medallion.refresh(small_landing, warehouse)
    return warehouse


def test_corrupt_record_is_counted_without_failing_load(small_landing, warehouse):
    assert collect_rows(bronze.load_feeds(small_landing, warehouse)) == [
        ("orders", 13, 13, 1, "Success"),
        ("customers", 6, 6, 0, "Success"),
        ("products", 6, 6, 0, "Success"),
        ("returns", 4, 4, 0, "Success"),
    ]


def test_corrupt_records_can_be_excluded_from_silver(layers):
    valid_df = bronze.read_bronze_feeds(layers, keep_corrupt=False).orders
    assert collect_rows(
        bronze.read_bronze_feeds(layers).orders.exceptAll(valid_df), "order_id"
    ) == [("o8",)]


def test_daily_sales(layers):
    assert sorted(collect_rows(gold.DAILY_SALES.read(layers))) == [
        ("2024-01-02", "Tools", 240.0, 2, 3, 120.0, 0.5),
        ("2024-01-08", "Tools", 40.0, 1, 2, 40.0, 0.0),
        ("2024-01-09", "Tools", 18.0, 1, 2, 18.0, 1.0),
        ("2024-01-10", "Tools", 4.0, 1, 1, 4.0, 0.0),
        ("2024-04-08", "Books", 8.0, 2, 1, 8.0, 0.0),
        ("2024-04-08", "Tools", 90.0, 1, 1, 90.0, 0.0),
    ]


def test_customers_inactive_for_at_least_90_days_are_at_risk(layers):
    assert sorted(
        collect_rows(
            gold.CUSTOMER_ANALYTICS.read(layers).drop(
                "name", "segment", "last_order_date"
            )
        )
    ) == [
        ("c1", 290.0, 97.0, 1, 0, "Active"),
        ("c2", 40.0, None, 3, 97, "At Risk"),
        ("c3", 58.0, 1.0, 2, 90, "At Risk"),
        ("c4", 4.0, None, 5, 89, "Active"),
        ("c5", 8.0, 0.0, 4, 0, "Active"),
    ]


def test_revenue_bridge_components_sum_to_revenue_change(spark):
    rows = [
        (datetime.date(2024, month, 5), "Tools", *sale)
        for month, *sale in [(1, 2, 10.0, 20), (2, 3, 20.0, 45)]
    ]
    schema = "order_date date, category string, quantity int, unit_price double, order_revenue int"
    assert sorted(
        collect_rows(sales.revenue_bridge(create_local_df(spark, rows, schema)))
    ) == [
        ("2024-01-01", "Tools", 20.0, None, None, None, None),
        ("2024-02-01", "Tools", 45.0, 25.0, 10.0, 30.0, -15.0),
    ]


def test_top_products_share_rank_on_ties_and_totals_include_all_products(layers):
    assert sorted(
        collect_rows(
            gold.PRODUCT_PERFORMANCE.read(layers).drop(
                "order_year", "category", "product_name"
            )
        )
    ) == [
        (1, "p1", 200.0, 302.0, 66.23, None, None, 1),
        (1, "p2", 40.0, 302.0, 13.25, None, None, 2),
        (1, "p3", 40.0, 302.0, 13.25, None, None, 2),
        (1, "p4", 18.0, 302.0, 5.96, None, None, 3),
        (4, "p1", 90.0, 90.0, 100.0, 200.0, -110.0, 1),
        (4, "p6", 8.0, 8.0, 100.0, None, None, 1),
    ]


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ((80, 15, 5), "ABC"),
        ((90, 6, 4), "BCC"),
        ((5, -5, None), "CCC"),
        ((100, 30, -30), "CCC"),
    ],
)
def test_abc_thresholds_are_exact_and_class_a_may_be_empty(spark, revenues, classes):
    sales_df = spark.createDataFrame(
        enumerate(revenues), "product_id int, order_revenue int"
    )
    ranked_df = products.abc_classes(
        sales_df.withColumn("product_name", sales_df.product_id)
    ).orderBy("product_id")
    assert "".join(row.abc_class for row in ranked_df.collect()) == classes
