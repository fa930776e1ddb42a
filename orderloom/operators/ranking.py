"""Exact ranks, ntiles, shares and quantiles over whole tables, without a single-task sort."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import integer_divide
from orderloom.operators.joins import join_dimension
from orderloom.operators.lineup import DistributedWindow
from orderloom.runtime.scratch import materialize

MAX_COLLECTED_VALUES = 10_000


def with_ntile(
    df: DataFrame,
    order_by: Sequence[Column | str],
    num_tiles: int,
    output_column: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based tile number like SQL's ``ntile``, assigning remainder rows to the first tiles."""
    ranked_df = (
        DistributedWindow.of(df, order_by, group_by)
        .ahead("_ahead")
        .overall("_size")
        .rows()
    )
    row_index = F.col("_ahead")
    group_size = F.col("_size")
    base_tile_size = integer_divide(group_size, num_tiles)
    num_large_tiles = group_size % num_tiles
    tile_index = F.when(
        row_index < num_large_tiles * (base_tile_size + 1),
        integer_divide(row_index, base_tile_size + 1),
    ).otherwise(integer_divide(row_index - num_large_tiles, base_tile_size))
    return ranked_df.withColumn(output_column, (tile_index + 1).cast("int")).drop(
        "_ahead", "_size"
    )


def with_group_total(
    df: DataFrame, group_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the sum of ``value_column`` over each row's group. A group does not need to fit in one task."""
    df = materialize(df)
    if not group_by:
        return df.withColumn(output_column, df.agg(F.sum(value_column)).scalar())
    totals_df = df.groupBy(*group_by).agg(F.sum(value_column).alias(output_column))
    return join_dimension(df, totals_df, group_by, spread_by=df.columns, null_safe=True)


def exact_quantile(
    df: DataFrame,
    column: str,
    quantile: Fraction,
    max_collected: int = MAX_COLLECTED_VALUES,
    weight: str | None = None,
) -> float | None:
    """Return the value at rank ``ceil(quantile * n)`` among a column's n values, or None if n is 0.

    Nulls and NaN are ignored. Values are first aggregated into a histogram, which is searched on
    the driver if it has at most ``max_collected`` entries and on the cluster otherwise.
    The optional ``weight`` column gives each row's frequency, which defaults to 1.
    """
    value = F.col(column)
    frequency = F.sum(weight) if weight else F.count("*")
    valid_df = df.filter(value.isNotNull() & ~F.isnan(value))
    histogram_df = valid_df.groupBy(value.alias("value")).agg(frequency.alias("count"))
    entries = sorted(histogram_df.limit(max_collected + 1).collect())
    if len(entries) <= max_collected:
        cumulative_counts = list(accumulate(count for _, count in entries))
        candidates = (
            entry.value
            for entry, cumulative_count in zip(entries, cumulative_counts)
            if cumulative_count >= math.ceil(quantile * cumulative_counts[-1])
        )
        return next(candidates, None)
    cumulative_df = (
        DistributedWindow.of(histogram_df, ["value"])
        .ahead("ahead", "count")
        .overall("size", "count")
        .rows()
    )
    reaches_quantile = (
        F.col("ahead") + F.col("count")
    ) * quantile.denominator >= F.col("size") * quantile.numerator
    return cumulative_df.filter(reaches_quantile).agg(F.min("value")).first()[0]
