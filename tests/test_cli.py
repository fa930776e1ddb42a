from __future__ import annotations

import pytest

from orderloom.cli import main
from tests.support import collect_rows


def test_merge_applies_delivery_to_refreshed_layers(
    spark, small_landing, tmp_path, capsys
):
    database_args = [
        "--database",
        "merged_by_hand",
        "--location",
        str(tmp_path / "tables"),
    ]
    (tmp_path / "delivery.json").write_text(
        '{"order_id": "new", "customer_id": "c1", "product_id": "p1", "quantity": 1}'
    )
    main(["refresh", small_landing, *database_args])
    main(["merge", str(tmp_path / "delivery.json"), "--format", "json", *database_args])
    # The new order adds 90 in revenue: 100 minus the imputed median discount of 10%.
    assert capsys.readouterr().out.count("|490.0") == 2


def test_check_validates_headers_without_database(spark, small_landing, capsys):
    main(["check", small_landing])
    assert capsys.readouterr().out.count("|ok ") == 4


def test_query_writes_output_to_new_directory(spark, empty_shop, tmp_path):
    main(["query", "order_funnel", empty_shop, "--output", str(tmp_path / "funnel")])
    assert collect_rows(spark.read.parquet(str(tmp_path / "funnel"))) == [
        (0, 0, 0, None, None, None)
    ]


def test_lists_queries_and_rejects_unknown_query(capsys):
    main(["list"])
    assert "order_funnel: Orders received" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
