"""Partition layout and schema evolution for stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SHARD_COLUMN = "shard"
SHARD_COUNT = 16
ID_RANGE_COLUMN = "id_range"
_SERIAL_CHARS = 4
_MAX_ID_RANGES = 4096


class SchemaConflictError(ValueError):
    """Raised when an incoming column's type differs from its stored type."""


@dataclass(frozen=True)
class PartitionLayout:
    """Hive-style partitioning on the ``partition_by`` columns, which must be integers or dates."""

    partition_by: Sequence[str] = ()

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns. Unlike a repartition, this splits skewed partitions."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def folder(self) -> Column:
        """Return each row's partition path, relative to the table directory."""
        values = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION))
            for name in self.partition_by
        }
        return F.concat_ws(
            "/", *[F.concat(F.lit(f"{name}="), value) for name, value in values.items()]
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition paths of the rows in ``df``."""
        return [
            row[0]
            for row in df.select(*self.partition_by)
            .distinct()
            .select(self.folder())
            .collect()
        ]

    def clauses(self) -> str:
        """Return the ``PARTITIONED BY`` clause for ``CREATE TABLE``, or an empty string if unpartitioned."""
        return (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )


def with_shard(df: DataFrame, key: str) -> DataFrame:
    """Add a hash partition column for a keyed table with no date column. A key always maps to the same shard."""
    return df.withColumn(
        SHARD_COLUMN, F.pmod(F.xxhash64(key), F.lit(SHARD_COUNT)).cast("int")
    )


def with_id_range(df: DataFrame, key: str) -> DataFrame:
    """Add a partition column from a hash of the id prefix, so recent sequential ids are colocated."""
    prefix = F.left(key, F.length(key) - _SERIAL_CHARS)
    return df.withColumn(
        ID_RANGE_COLUMN, F.pmod(F.xxhash64(prefix), F.lit(_MAX_ID_RANGES)).cast("int")
    )


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return the existing columns in their original order, followed by any new incoming columns."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    conflicts = [
        f"{field.name} is stored as {existing_types[field.name.lower()]} but offered as {field.dataType.simpleString()}"
        for field in incoming
        if existing_types.get(field.name.lower())
        not in (None, field.dataType.simpleString())
    ]
    if conflicts:
        raise SchemaConflictError("; ".join(conflicts))
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in existing_types),
        ]
    ).toNullable()
