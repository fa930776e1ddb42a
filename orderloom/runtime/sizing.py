"""Size estimates and session thresholds that operators use to choose between query plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows take many times more space in memory during a sort than they do on disk.
SORTED_SPLIT_BYTES = 32 * 1024**2
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. It is based on file sizes and triggers no Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    return _get_byte_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each task can sort its partition without spilling."""
    if _get_byte_setting(spark, _MAX_PARTITION_BYTES_SETTING) <= SORTED_SPLIT_BYTES:
        yield
        return
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_SETTING)
    spark.conf.set(_MAX_PARTITION_BYTES_SETTING, SORTED_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_SETTING, original_value)


def _get_byte_setting(spark: SparkSession, key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
