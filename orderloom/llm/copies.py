"""Weight exact duplicates so that each distinct text counts once and heavy duplication cannot skew statistics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import null_to_empty
from orderloom.runtime.scratch import materialize

# About 50 MB as a hash table. Above this many duplicated texts, fall back to a shuffle join.
MAX_BROADCAST_TEXTS = 1_000_000


class WeightedTexts(NamedTuple):
    """All input rows with ``text``, ``text_hash`` and a ``weight`` of 1 / (number of rows with that text)."""

    rows: DataFrame
    row_count: int
    text_count: int


def weight_duplicates(docs: DataFrame, *columns: str) -> WeightedTexts:
    """Weight rows by the inverse frequency of their ``text``, keeping ``columns``. Null text is treated as empty."""
    hashed = docs.select(
        *columns,
        null_to_empty().alias("text"),
        F.xxhash64(null_to_empty()).alias("text_hash"),
    )
    duplicates = materialize(
        hashed.groupBy("text_hash")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    num_groups, num_redundant_rows = duplicates.agg(
        F.count("*"), F.zeroifnull(F.sum(F.col("copies") - 1))
    ).first()
    joined = hashed.join(
        F.broadcast(duplicates) if num_groups <= MAX_BROADCAST_TEXTS else duplicates,
        "text_hash",
        "left",
    )
    weighted = joined.withColumn("weight", 1 / F.coalesce("copies", F.lit(1))).drop(
        "copies"
    )
    row_count = docs.count()
    return WeightedTexts(weighted, row_count, row_count - num_redundant_rows)


def count_distinct_texts(weight: Column) -> Column:
    """Count distinct texts by summing their weights. The group must contain all duplicates of each of its texts."""
    return F.zeroifnull(F.rint(F.sum(weight))).cast("long")
