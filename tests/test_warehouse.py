from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderloom.runtime.scratch import (
    materialize,
    get_shared_dir,
    create_local_df,
    staged,
)
from orderloom.sources.layout import SchemaConflictError
from orderloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    local_path,
    collect_rows,
    session_with_settings,
    table_files,
)

ROWS = [(1, "a", 1), (2, "b", 1), (3, "c", 2), (4, "d", None)]


@pytest.fixture
def frame(spark):
    return lambda rows, schema="id int, label string, month int": create_local_df(
        spark, rows, schema
    )


def test_replace_drops_existing_rows_columns_and_partitions(warehouse, frame):
    warehouse.replace("t", frame(ROWS), ["month"])
    table_df = warehouse.replace("t", frame([(9.5,)], "price double"))
    assert (table_df.columns, collect_rows(table_df)) == (["price"], [(9.5,)])
    assert not any("month=" in file for file in table_files(warehouse, "t"))


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(spark, frame):
    warehouse = Warehouse.fresh(
        session_with_settings(
            spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        )
    )
    for rows in (ROWS, ROWS[:1]):
        table_df = warehouse.replace(
            "t", create_local_df(warehouse.spark, rows, frame([]).schema), ["month"]
        )
    assert collect_rows(table_df) == ROWS[:1]


def test_reload_replaces_rows_and_merges_schema(warehouse, frame):
    warehouse.replace("t", frame(ROWS))
    for _ in range(2):
        table_df = warehouse.reload("t", frame([("new", 7)], "brand string, id int"))
        assert (table_df.columns, collect_rows(table_df)) == (
            ["id", "label", "month", "brand"],
            [(7, None, None, "new")],
        )


@pytest.mark.parametrize("write", [Warehouse.reload, Warehouse.append])
def test_type_conflict_leaves_table_unchanged(warehouse, frame, write):
    warehouse.replace("t", frame(ROWS))
    with pytest.raises(SchemaConflictError, match="ID is stored as int"):
        write(warehouse, "t", frame([("7",)], "ID string"))
    assert_same_rows(warehouse.read("t"), ROWS)


def test_append_evolves_schema_without_rewriting_files(warehouse, frame):
    warehouse.replace("t", frame(ROWS), ["month"])
    original_files = table_files(warehouse, "t")
    warehouse.append("t", frame([(3, True, 5)], "month int, flag boolean, id int"))
    assert original_files < table_files(warehouse, "t")
    expected = [*[(*row, None) for row in ROWS], (5, None, 3, True)]
    assert_same_rows(
        warehouse.read("t").select("id", "label", "month", "flag"), expected
    )


def test_append_does_not_commit_orphaned_files_from_failed_write(warehouse, frame):
    warehouse.replace("t", frame(ROWS[:1]))
    frame(ROWS).write.parquet(
        f"{warehouse.folder_of('t')}/_temporary/0/task_20240101_0001_m_000000"
    )
    warehouse.append("t", frame(ROWS[1:]))
    assert_same_rows(warehouse.read("t"), ROWS)


def test_cleared_table_uses_new_partition_columns(warehouse, frame):
    warehouse.replace("t", frame(ROWS[:1]))
    warehouse.clear("t", frame([]).schema, ["month"])
    assert sorted(warehouse.overwrite_partitions("t", frame(ROWS[1:3]))) == [
        "month=1",
        "month=2",
    ]
    reopened = Warehouse.open(
        warehouse.spark, f"{warehouse.database}_again", warehouse.location
    )
    assert_same_rows(reopened.read("t"), ROWS[1:3])


def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
    warehouse, frame
):
    warehouse.replace("t", frame(ROWS), ["month"])
    untouched_files = {
        file for file in table_files(warehouse, "t") if file.startswith("month=2")
    }
    updates_df = frame([(5, "e", 1), (6, "outside the scope", 2), (7, "g", 3)])
    warehouse.replace_partitions(
        "t", updates_df, frame([(1,), (3,), (None,)], "month int")
    )
    assert_same_rows(warehouse.read("t"), [(3, "c", 2), (5, "e", 1), (7, "g", 3)])
    assert untouched_files < table_files(warehouse, "t")


def test_merge_moves_rows_between_partitions_and_is_idempotent(warehouse, frame):
    warehouse.replace("t", frame(ROWS), ["month"])
    stale_keys_df = frame([(4, None), (4, 1), (2, 1)], "id int, month int")
    for _ in range(2):
        warehouse.merge("t", frame([(4, "moved", 1)]), ["id"], stale_keys_df)
        assert_same_rows(
            warehouse.read("t"), [(1, "a", 1), (4, "moved", 1), (3, "c", 2)]
        )


def test_failed_merge_leaves_table_unchanged(warehouse, frame):
    warehouse.replace("t", frame(ROWS), ["month"])
    failing_df = warehouse.spark.range(1, 3).select(
        F.col("id").cast("int"),
        F.raise_error("a task fails").cast("string").alias("label"),
        F.lit(1).alias("month"),
    )
    with pytest.raises(Exception, match="a task fails"):
        warehouse.merge(
            "t", failing_df, ["id"], frame([(1, 1), (2, 1)], "id int, month int")
        )
    assert_same_rows(warehouse.read("t"), ROWS)


def test_open_discovers_tables_missing_from_catalog(warehouse, frame):
    warehouse.replace("t", frame(ROWS), ["month"])
    reopened = Warehouse.open(
        warehouse.spark, f"{warehouse.database}_again", warehouse.location
    )
    assert collect_rows(reopened.sql("SELECT count(*), count(month) FROM t")) == [
        (4, 3)
    ]
    assert warehouse.spark.catalog.currentDatabase() == "default"


def test_reading_missing_table_fails(warehouse):
    assert not warehouse.has("t")
    with pytest.raises(AnalysisException):
        warehouse.read("t")


def test_supports_orc_table_format(spark, frame, tmp_path):
    warehouse = Warehouse.open(spark, "orc_tables", str(tmp_path), table_format="orc")
    warehouse.replace("t", frame(ROWS), ["month"])
    warehouse.merge("t", frame([(1, "z", 1)]), ["id"])
    assert_same_rows(warehouse.read("t"), [(1, "z", 1), *ROWS[1:]])
    assert all(file.endswith(".orc") for file in table_files(warehouse, "t"))


def test_intermediate_results_are_written_to_shared_dir(spark, frame):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_shared_dir(spark) in file for file in materialize(frame(ROWS)).inputFiles()
    )
    with staged(frame(ROWS)) as staged_df:
        file = local_path(staged_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
