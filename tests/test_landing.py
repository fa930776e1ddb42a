"""Test the landing file readers. All malformed lines are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from orderloom.jobs import bronze
from orderloom.queries import landing as landing_queries
from orderloom.runtime.scratch import materialize, create_local_df
from orderloom.sources.landing import (
    RawCsv,
    list_files,
    read_inferred,
    read_typed,
    stream_typed,
)
from orderloom.sources.line_archive import unpack
from tests.shops import SMALL_SHOP, write_landing
from tests.support import (
    assert_same_rows,
    local_path,
    collect_rows,
    session_with_settings,
)

LINES_SCHEMA = "feed string, file_name string, line_no bigint, line_text string"
SCHEMA = StructType().add("k", "string").add("n", "integer").add("v", "double")


def test_malformed_csv_lines_preserve_raw_text_and_parsable_fields(spark, tmp_path):
    expected = {
        "a,1,1.5": ("a", 1, 1.5, None),
        "b,two,2.5": ("b", None, 2.5, "b,two,2.5"),
        "c,3": ("c", 3, None, "c,3"),
        "d,4,4.5,extra": ("d", 4, 4.5, "d,4,4.5,extra"),
        "e,2.0,1": ("e", None, 1.0, "e,2.0,1"),
        ",5,": (None, 5, None, None),
        '" f,\\",6,1e2': (" f,\\", 6, 100.0, None),
    }
    (tmp_path / "a.csv").write_text("\n".join(["", "x,y,z", *expected, "", "  "]))
    assert_same_rows(
        materialize(read_typed(spark, str(tmp_path), SCHEMA)).drop("file_name"),
        list(expected.values()),
    )


def test_java_numeric_literals_and_control_characters_are_corrupt_in_batch_and_stream(
    spark, tmp_path
):
    expected = [
        ("a", 1, None, f"a,1,{literal}") for literal in ("15d", "0.5f", "0x1p3")
    ]
    expected += [
        ("\t", None, None, "\t"),
        ("#\x01", 2, None, "#\x01,2"),
        ("\x00b", 3, 4.0, None),
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["k,n,v", *(row[3] for row in expected[:-1]), "\x00b,3,4"])
    )
    assert_same_rows(
        read_typed(spark, str(tmp_path), SCHEMA).drop("file_name"), expected
    )
    writer = stream_typed(spark, str(tmp_path), SCHEMA).writeStream.trigger(
        availableNow=True
    )
    writer.start(format="memory", queryName="odd_numbers").awaitTermination()
    assert_same_rows(spark.table("odd_numbers").drop("file_name"), expected)


def test_audit_warns_when_reader_drops_a_record(warehouse, small_landing, monkeypatch):
    monkeypatch.setattr(
        bronze,
        "read_typed",
        lambda *args: read_typed(*args).filter("order_id IS NOT NULL"),
    )
    assert bronze.load_feed(f"{small_landing}/orders", warehouse, "orders") == (
        "orders",
        13,
        12,
        1,
        "WARNING",
    )


def test_lists_and_loads_files_with_hidden_or_special_names(spark):
    file_names = [
        "_late.csv",
        ".late.csv",
        "orders_2024-01-01T10:30.csv",
        "~escaped~%3A~",
        "_50%25.csv",
    ]
    lines = [
        ("orders", name, line_no, "a,1,2") for name in file_names for line_no in (1, 2)
    ]
    landing_dir = unpack(create_local_df(spark, lines, LINES_SCHEMA))
    for df in (
        list_files(spark, landing_dir),
        read_typed(spark, f"{landing_dir}/orders", SCHEMA),
    ):
        assert sorted(collect_rows(df, "file_name")) == sorted(zip(file_names))


def test_missing_json_key_is_null_but_type_mismatch_is_corrupt(spark, tmp_path):
    expected = {
        '{"v": 2, "k": "a", "other": [1]}': ("a", None, 2.0, None),
        '{"k": "b", "n": "1", "v": 0.5}': (
            "b",
            None,
            0.5,
            '{"k": "b", "n": "1", "v": 0.5}',
        ),
        '{"k": "c", "n": 2': (None, None, None, '{"k": "c", "n": 2'),
    }
    (tmp_path / "a.json").write_text("\n".join([*expected, "", " "]))
    records_df = materialize(read_typed(spark, str(tmp_path), SCHEMA, "json"))
    assert_same_rows(records_df.drop("file_name"), list(expected.values()))


@pytest.mark.parametrize(
    ("file_format", "text"),
    [("csv", "K,v\na,1\nb,2.5"), ("json", '{"K": "a", "v": 2.5}')],
)
def test_inferred_schema_must_have_required_columns(spark, tmp_path, file_format, text):
    (tmp_path / "records").write_text(text)
    assert read_inferred(spark, str(tmp_path), file_format, ["k"]).dtypes == [
        ("K", "string"),
        ("v", "double"),
    ]
    with pytest.raises(ValueError, match="lacks the columns n"):
        read_inferred(spark, str(tmp_path), file_format, ["k", "n"])


def test_feeds_can_be_single_files_in_landing_directory(spark, warehouse, tmp_path):
    for feed, text in SMALL_SHOP.items():
        (tmp_path / f"{feed}.csv").write_text(text)
    counts = {"orders": 13, "customers": 6, "products": 6, "returns": 4}
    assert (
        dict(
            collect_rows(
                bronze.load_feeds(str(tmp_path), warehouse),
                "table_name",
                "rows_written",
            )
        )
        == counts
    )
    assert (
        dict(
            collect_rows(
                RawCsv(spark, str(tmp_path), list(counts)).files(),
                "feed",
                "record_count",
            )
        )
        == counts
    )


def test_missing_directory_is_logged_and_lists_no_files(spark, tmp_path, caplog):
    assert list_files(spark, str(tmp_path / "nowhere")).collect() == []
    assert "nowhere does not exist" in caplog.text


def test_feed_without_files_overwrites_previous_load(
    small_landing, warehouse, tmp_path
):
    bronze.load_feed(f"{small_landing}/orders", warehouse, "orders")
    assert bronze.load_feed(str(tmp_path / "orders"), warehouse, "orders") == (
        "orders",
        0,
        0,
        0,
        "Success",
    )


def test_every_record_is_either_clean_or_quarantined(warehouse, tmp_path):
    feeds = {
        **SMALL_SHOP,
        "returns": SMALL_SHOP["returns"] + "r5,o1\nr6,o1,2024-01-01,LATE,1,2\n",
    }
    corrupt_df = bronze.quarantine_corrupt_records(
        write_landing(tmp_path, feeds), warehouse
    )
    expected_reasons = [
        ("orders", "bad_number"),
        ("returns", "too_few_fields"),
        ("returns", "too_many_fields"),
    ]
    assert sorted(collect_rows(corrupt_df, "feed", "reason")) == expected_reasons
    assert [warehouse.read(f"clean_{feed}").count() for feed in feeds] == [12, 6, 6, 4]


def test_header_is_first_non_blank_line_when_file_spans_partitions(spark, tmp_path):
    session = session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    )
    raw_csv = RawCsv(
        session,
        write_landing(tmp_path, {"orders": "\nb,a\n" + "1,2\n" * 2000}),
        ["orders"],
    )
    assert collect_rows(raw_csv.files()) == [("orders", "orders.csv", ["b", "a"], 2000)]
    assert raw_csv.records().count() == 2000


def test_writes_preview_and_loadable_files_tables(spark, odd_shop, warehouse):
    landing_queries.landing_raw_orders(spark, odd_shop, warehouse)
    landing_queries.landing_header_check(spark, odd_shop, warehouse)
    assert warehouse.read("landing_orders_preview").count() == 5
    file_names = {
        name for (name,) in collect_rows(warehouse.read("loadable_files"), "file_name")
    }
    assert file_names == {"large.csv", "upper case+1.csv", "header_only.csv"}


def test_reports_files_missing_key_column(spark, odd_shop, warehouse):
    landing_queries.landing_schema_inference(spark, odd_shop, warehouse)
    assert set(collect_rows(warehouse.read("files_without_key"), "file_name")) == {
        ("keyless.csv",),
        ("blank.csv",),
    }


def test_unpack_preserves_content_and_line_order_across_tasks(cluster):
    files = {
        ("a", "long.csv"): [f"línea {n}" for n in range(3000)],
        ("a", "50% +.csv"): [""],
        ("b", "long.csv"): ["x"],
    }
    rows = [
        (*file, 2 * n, text)
        for file, lines in files.items()
        for n, text in enumerate(lines)
    ]
    landing_dir = unpack(create_local_df(cluster, reversed(rows), LINES_SCHEMA))
    expected = {
        file: "".join(f"{text}\n" for text in lines).encode()
        for file, lines in files.items()
    }
    assert {
        path.parts[-2:]: path.read_bytes()
        for path in local_path(landing_dir).glob("*/*")
    } == expected
    assert_same_rows(
        list_files(cluster, landing_dir),
        [(*file, len(content)) for file, content in expected.items()],
    )


def test_unpack_rejects_path_traversal(spark):
    with pytest.raises(Exception, match="not a plain folder and file name"):
        unpack(create_local_df(spark, [("a", "../../escaped", 1, "x")], LINES_SCHEMA))
