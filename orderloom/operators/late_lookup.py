"""Join a wide dimension so that few fact rows carry its columns through a downstream shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_dimension
from orderloom.runtime.scratch import materialize
from orderloom.runtime.sizing import broadcast_threshold, estimated_bytes, is_small


def join_dimension_across_shuffle(
    shuffle: Callable[[DataFrame], DataFrame],
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame,
) -> DataFrame:
    """Combine an inner or left ``join_dimension`` with a ``shuffle`` step that does not use the dimension's columns.

    The dimension rows most referenced by ``keys_like``, up to the broadcast threshold, are broadcast
    joined after that step. Only facts with other keys are joined before it, in a separate shuffle join.
    """
    if is_small(dimension):
        return shuffle(facts).join(F.broadcast(dimension), key, how)
    if broadcast_threshold(facts.sparkSession) <= 0:
        return shuffle(
            join_dimension(
                facts, dimension, [key], how, spread_by=spread_by, keys_like=keys_like
            )
        )
    value_cols = dimension.drop(key).columns
    hot_dimension = _select_hot_key_rows(dimension, keys_like, key).select(
        key, F.struct(*value_cols).alias("_common")
    )
    hot_keys = F.broadcast(hot_dimension.select(key))
    cold_facts, cold_keys = (
        df.join(hot_keys, key, "anti") for df in (facts, keys_like)
    )
    cold_joined = join_dimension(
        cold_facts, dimension, [key], how, spread_by=spread_by, keys_like=cold_keys
    )
    shuffled = shuffle(
        facts.join(hot_keys, key, "semi").unionByName(
            cold_joined, allowMissingColumns=True
        )
    )
    joined = shuffled.join(F.broadcast(hot_dimension), key, "left")
    return joined.withColumns(
        {name: F.coalesce(F.col("_common")[name], name) for name in value_cols}
    ).drop("_common")


def _select_hot_key_rows(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Return all dimension rows for the most frequent keys in ``facts``, breaking ties by key hash."""
    key_counts = facts.groupBy(key).agg(F.count("*").alias("_uses"))
    weight = F.zeroifnull("_uses") + F.xxhash64(key) / 2.0**64
    weighted = materialize(
        dimension.join(key_counts, key, "left").withColumn("_uses", weight)
    )
    broadcast_fraction = broadcast_threshold(dimension.sparkSession) / estimated_bytes(
        dimension
    )
    cutoff = max(
        weighted.approxQuantile(
            "_uses", [1 - broadcast_fraction], broadcast_fraction / 20
        ),
        default=0,
    )
    return weighted.filter(F.col("_uses") > cutoff).drop("_uses")
