"""Test synthetic files with timestamps (and so colons) in their names, as may occur in a user's landing directory."""

from __future__ import annotations

import pytest

from orderloom.jobs.bronze import load_landed_feed
from orderloom.sources.feeds import ORDERS
from orderloom.sources.landing import RawCsv, list_files, read_inferred, stream_typed
from tests.shops import SMALL_SHOP
from tests.support import collect_rows

FILE_NAME = "orders_2024-01-01T10:30.csv"
RECORD_COUNT = len(SMALL_SHOP["orders"].splitlines()) - 1


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / FILE_NAME).write_text(SMALL_SHOP["orders"])
    return str(tmp_path)


def test_lists_and_inspects_file_with_colon_in_name(spark, landing):
    assert collect_rows(list_files(spark, landing), "file_name") == [(FILE_NAME,)]
    assert collect_rows(
        RawCsv(spark, landing, ["orders"]).files(), "file_name", "record_count"
    ) == [(FILE_NAME, RECORD_COUNT)]
    assert read_inferred(spark, f"{landing}/orders").count() == RECORD_COUNT


def test_loads_file_with_colon_in_name(landing, warehouse):
    assert load_landed_feed(landing, warehouse, "orders") == (
        "orders",
        RECORD_COUNT,
        RECORD_COUNT,
        1,
        "Success",
    )


def test_streams_file_with_colon_in_name(spark, landing, tmp_path):
    file_names = []
    writer = stream_typed(spark, f"{landing}/orders", ORDERS).writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: file_names.extend(collect_rows(batch_df, "file_name"))
    )
    assert writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination(
        120
    )
    assert file_names == [(FILE_NAME,)] * RECORD_COUNT
