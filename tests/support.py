"""Shared test helpers."""

from __future__ import annotations

import datetime
import json
import math
import os
from collections.abc import Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.money import cast_decimals_to_double
from orderloom.queries.inputs import silver_rows
from orderloom.runtime.scratch import materialize
from orderloom.sources.warehouse import Warehouse

# Simulate a cluster: disable automatic broadcast joins, split small inputs across tasks and use a time zone with DST.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> list:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_float_values,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        [v is None for v in row],
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, comparing doubles with a tolerance and all other values exactly."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create an isolated session so that its settings do not leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, converting decimals to doubles and dates to strings."""
    selected_df = cast_decimals_to_double(df.select(*columns or ["*"]))
    return [
        tuple(str(v) if isinstance(v, datetime.date) else v for v in row)
        for row in selected_df.collect()
    ]


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def table_files(warehouse: Warehouse, table: str) -> set[str]:
    """Return a table's data file paths relative to its directory. Every write generates new file names."""
    table_dir = local_path(warehouse.folder_of(table))
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("part-*")}


def february_files(warehouse: Warehouse, table: str) -> set[str]:
    return {file for file in table_files(warehouse, table) if "order_month=2" in file}


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_shuffle_stats(df: DataFrame) -> list[tuple[dict[str, str], int]]:
    """Execute a DataFrame and return the column types and number of records written for each shuffle."""
    df._jdf.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffle_stats = []
    while stack:
        node = stack.pop()
        node_name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node_name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            stack.append(node.plan())
        elif node_name == "Exchange":
            column_types = {
                field["name"]: field["type"]
                for field in json.loads(node.schema().json())["fields"]
            }
            shuffle_stats.append(
                (column_types, node.metrics().apply("shuffleRecordsWritten").value())
            )
    return shuffle_stats


def materialize_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(silver_rows(spark, data_dir))
