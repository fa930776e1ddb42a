"""Test column profiling and order validation rules on synthetic rows against hand-calculated results."""

from __future__ import annotations

from orderloom.queries import quality
from tests.shops import write_tables
from tests.support import assert_same_rows

NAN = float("nan")


def test_profile_distinguishes_missing_from_empty_and_counts_code_points(
    spark, tmp_path
):
    returns = [
        ("r", "o", None, "", 0.0),
        ("r", "O", None, "é", -0.0),
        ("r", "o ", None, "e\u0301", NAN),
        (None, "o", None, "😀😀😀", -2.5),
    ]
    profile = quality.feed_column_profile(
        spark, write_tables(tmp_path, {"feed_returns": returns})
    ).collect()
    expected = [
        ("return_id", 4, 1, 1, 1, None, None),
        ("order_id", 4, 0, 3, 2, None, None),
        ("return_date", 4, 4, 0, None, None, None),
        ("reason_code", 4, 0, 4, 3, None, None),
        ("refund_amount", 4, 1, 2, None, -2.5, 0.0),
    ]
    assert_same_rows(
        [row[1:] for row in profile if row.table_name == "feed_returns"], expected
    )
    assert [row[2:] for row in profile if row.table_name != "feed_returns"] == [
        (0, 0, 0, None, None, None)
    ] * 24


def test_order_rules_handle_boundary_values_and_split_valid_from_invalid_rows(
    spark, warehouse, tmp_path
):
    orders = [
        ("fine", "c", "p", 1, "2024-02-29", "Shipped", None, 1.0, "2024-02-29"),
        ("fine", "", "p", 1, "2024-01-01", "shipped", None, None, None),
        *[("twice", "c", "p", 0, "2024-01-02", None, None, 0.0, "2024-01-01")] * 2,
        ("dates", "c", "p", 1, "2023-02-29", "Delivered", None, NAN, "2023-1-5"),
        (None, "c", "p", None, None, "Delivered", None, -0.01, None),
        (None, "c", None, 1, "2024-01-01", "Pending", None, 1.01, None),
    ]
    expected = [
        *[("twice", rule, 2) for rule in ("bad_quantity", "shipped_before_ordered")],
        *[
            ("dates", rule, 1)
            for rule in ("bad_order_date", "bad_shipped_date", "bad_discount")
        ],
        *[
            (None, rule, 1)
            for rule in ("bad_quantity", "bad_order_date", "shipped_without_date")
        ],
        *[(None, rule, 2) for rule in ("missing_key", "bad_discount")],
    ]
    data_dir = write_tables(tmp_path, {"feed_orders": orders})
    assert_same_rows(
        quality.order_rule_violations(spark, data_dir, warehouse), expected
    )
    assert [
        warehouse.read(table).count() for table in ("valid_orders", "invalid_orders")
    ] == [2, 5]
