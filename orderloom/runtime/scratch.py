"""Materialization of intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.runtime import filesystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_scope_dirs: ContextVar[list[str]] = ContextVar("scope_folders")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_unique_dir(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Create a uniquely named directory under ``parent``, which defaults to the shared directory."""
    path = filesystem.qualify_path(
        spark,
        f"{parent or get_shared_dir(spark)}/orderloom-{purpose}-{uuid.uuid4().hex}",
    )
    filesystem.make_dirs(spark, path)
    return path


def create_session_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique directory that is deleted when the enclosing ``scope`` or the application exits."""
    path = create_unique_dir(spark, purpose)
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _scope_dirs.get([]).append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Track the intermediate results that this thread writes within the block, and delete them on exit."""
    paths: list[str] = []
    token = _scope_dirs.set(paths)
    try:
        yield
    finally:
        _scope_dirs.reset(token)
        for path in paths:
            _remove_dir(spark, path)


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Create a unique directory that is deleted when the block exits."""
    path = create_unique_dir(spark, purpose, parent)
    try:
        yield path
    finally:
        _remove_dir(spark, path)


def _remove_dir(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = filesystem.resolve_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def _materialize_to(path: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to a directory from ``create_session_dir`` and read them back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the copy is columnar and has
    accurate size statistics, so downstream steps can prune columns and joins can check its size
    before broadcasting it.
    """
    return _materialize_to(create_session_dir(rows.sparkSession, "step"), rows)


def materialize_with_metric(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and evaluate an aggregate over all of them in the same pass."""
    return IterationCheckpointer().advance(rows, agg_expr)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return materialize_with_metric(rows, F.count("*"))


class IterationCheckpointer:
    """Checkpoints each iteration's state and deletes the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(
        self, rows: DataFrame, agg_expr: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Checkpoint ``rows`` and return them with an aggregate computed in the same pass (row count by default)."""
        spark = rows.sparkSession
        observation = Observation()
        previous_dir = self._folder
        self._folder = create_session_dir(spark, "state")
        metric = F.count("*") if agg_expr is None else agg_expr
        checkpoint_df = _materialize_to(
            self._folder, rows.observe(observation, metric.alias("measure"))
        )
        if previous_dir:
            _remove_dir(spark, previous_dir)
        return checkpoint_df, observation.get["measure"]


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block, so that long-running jobs do not leak scratch files."""
    with temporary_folder(rows.sparkSession, "stage") as staging_dir:
        yield _materialize_to(staging_dir, rows)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
