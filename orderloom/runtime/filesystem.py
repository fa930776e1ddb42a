"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme, so it resolves the same on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's immediate subdirectories."""
    fs, hadoop_path = resolve_path(spark, path)
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def list_entries(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """List the names of a directory's immediate children that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, path)
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return [status.getPath().getName() for status in statuses]


def count_entries(spark: SparkSession, path: str) -> int:
    """Count a directory's immediate children, returning 0 if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = resolve_path(spark, source)
    if not fs.rename(source_path, resolve_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory and its subdirectories."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
