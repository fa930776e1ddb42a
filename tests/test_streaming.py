"""Tests for the streaming jobs. Each job is restarted from its checkpoint for every micro-batch."""

from __future__ import annotations

import datetime
import struct

import pytest

from orderloom.jobs import bronze
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.feeds import INPUT_SCHEMAS, ORDERS, RETURNS
from orderloom.streaming import churn, ingest, returns
from orderloom.streaming.sinks import checkpoint_location
from tests.shops import NAN, SMALL_SHOP, make_order
from tests.support import assert_same_rows, local_path, collect_rows


class FileStreamSource:
    """A streaming source backed by a directory to which tests append Parquet batches."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def send(self, *rows):
        create_local_df(self._spark, rows, self._schema).coalesce(1).write.parquet(
            self._folder, "append"
        )


@pytest.fixture
def order_source(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "orders", ORDERS)


def remove_last_checkpoint_commit(warehouse, table):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = local_path(checkpoint_location(warehouse, table)) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_files_are_ingested_exactly_once_on_batch_replay(warehouse, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(SMALL_SHOP["orders"])
        ingest.ingest_files(
            str(tmp_path), warehouse, available_now=True
        ).awaitTermination()
        remove_last_checkpoint_commit(warehouse, "bronze_orders")
    assert sorted(collect_rows(ingest.ingested_order_files(warehouse))) == [
        ("a.csv", 13, 1, 2),
        ("b.csv", 13, 1, 2),
    ]


def test_stream_rejects_table_populated_by_batch_job(small_landing, warehouse):
    bronze.load_landed_feed(small_landing, warehouse, "orders")
    with pytest.raises(ValueError, match="would hide"):
        ingest.ingest_files(f"{small_landing}/orders", warehouse, available_now=True)
    assert warehouse.read("bronze_orders").count() == 13


def test_deduplication_normalizes_nan_and_signed_zero(order_source, warehouse):
    noncanonical_nan = struct.unpack(">d", bytes.fromhex("fff8000000000001"))[0]
    for discounts in ((NAN, 0.0, None), (noncanonical_nan, -0.0, None, 0.1)):
        order_source.send(
            *[make_order(None, None, discount_pct=discount) for discount in discounts]
        )
        ingest.deduplicate_messages(
            order_source.stream, warehouse, available_now=True
        ).awaitTermination()
    assert_same_rows(
        ingest.read_order_messages(warehouse).select("discount_pct"),
        [(NAN,), (0.0,), (None,), (0.1,)],
    )


def test_batch_replay_does_not_lose_or_duplicate_messages(order_source, warehouse):
    for order_ids in ("aab", "bc", "ad"):
        order_source.send(*[make_order(order_id, None) for order_id in order_ids])
        ingest.deduplicate_messages(
            order_source.stream, warehouse, available_now=True
        ).awaitTermination()
        remove_last_checkpoint_commit(warehouse, ingest.MESSAGES_TABLE)
    assert sorted(
        collect_rows(ingest.read_order_messages(warehouse), "order_id")
    ) == list(zip("abcd"))


def test_late_row_is_counted_in_its_hourly_window(spark, warehouse, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "updates", INPUT_SCHEMAS["order_updates"]
    )
    earlier_ts = datetime.datetime(2024, 2, 1, 9, 59)
    later_ts = datetime.datetime(2025, 1, 1)
    for batch in (
        [(earlier_ts, "2024-01-31"), (later_ts, "unknown")],
        [(earlier_ts, "2024-02-01")],
    ):
        source.send(
            *[(0, 1, received_at, *make_order("o", day)) for received_at, day in batch]
        )
        ingest.monitor_lateness(
            source.stream, warehouse, available_now=True
        ).awaitTermination()
    expected = [
        ("2024-02-01 09:00:00", 2, 0, 1, 1, 1),
        ("2025-01-01 00:00:00", 1, 1, 0, 0, None),
    ]
    assert sorted(collect_rows(ingest.read_hourly_arrivals(warehouse))) == expected


def test_return_is_matched_to_late_arriving_order(
    spark, order_source, warehouse, tmp_path
):
    return_source = FileStreamSource(spark, tmp_path / "returns", RETURNS)
    steps = [
        (
            return_source,
            ("r1", "a", "2024-02-02", None, None),
            ("a", 1, "2024-02-02", False, None, None),
        ),
        (
            order_source,
            make_order("a", "2024-01-20"),
            ("a", 1, "2024-02-02", True, "2024-01-20", 13),
        ),
        (
            return_source,
            ("r2", "a", "2024-01-25", None, None),
            ("a", 2, "2024-01-25", True, "2024-01-20", 5),
        ),
    ]
    for source, row, expected in steps:
        source.send(row)
        query = returns.match_returns(
            order_source.stream, return_source.stream, warehouse, available_now=True
        )
        query.awaitTermination()
        assert collect_rows(returns.read_return_matches(warehouse)) == [expected]


def test_customer_becomes_at_risk_without_new_activity(order_source, warehouse):
    for day, signal in (("2024-03-30", "Active"), ("2024-03-31", "At Risk")):
        order_source.send(
            make_order("a", "2024-01-01", "idle"), make_order("b", day, "busy")
        )
        churn.track_activity(
            order_source.stream, warehouse, available_now=True, compact_every=2
        ).awaitTermination()
        signals = collect_rows(
            churn.read_churn_signals(warehouse),
            "customer_id",
            "first_order_date",
            "churn_signal",
        )
        assert sorted(signals) == [
            ("busy", "2024-03-30", "Active"),
            ("idle", "2024-01-01", signal),
        ]
    assert warehouse.read(churn.ACTIVITY_TABLE).count() == 2
