"""Top-N selection per group and deterministic sampling.

Spark pushes a rank filter (with a limit of up to 1000) into each map task before the shuffle, so
even a heavily skewed group shuffles only a few candidate rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def first_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in column ``name``."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= n)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order``."""
    return first_n_per_group(rows, group, order, 1, "_place").drop("_place")


def leaders_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the rows with dense rank 1 to ``n`` in each group. Ties can yield more than ``n`` rows."""
    rank = F.dense_rank().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= n)


def sample_by_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    probability: float,
    limit: int,
    seed: int,
) -> DataFrame:
    """Sample each key with ``probability`` and return at most ``limit`` of the sampled rows.

    Sampling hashes the seed and key, so unlike ``DataFrame.sample`` it does not depend on row
    order or partitioning.
    """
    normalized_hash = F.xxhash64(F.lit(seed), *key_columns) / 2.0**64 + 0.5
    return (
        rows.filter(normalized_hash < probability)
        .orderBy(normalized_hash, *key_columns)
        .limit(limit)
    )
