"""Equi-joins with size-checked broadcasts and salting for skewed keys."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.key_filter import split_by_bloom_filter
from orderloom.runtime.scratch import materialize
from orderloom.runtime.sizing import is_small, shuffle_partitions

SAMPLED_ROWS_PER_PARTITION = 1000
# The hot key threshold and the target salt bucket size, as fractions of the average shuffle partition load.
HOT_KEY_LOAD_THRESHOLD = 0.5
SALT_BUCKET_LOAD = 0.125
# Numbers of trailing characters to drop when grouping keys into ranges by prefix, from coarse to fine.
_RANGE_SPLITS = (1024, 16, 8, 6, 5, 4, 3)

# The random suffix avoids collisions with input columns.
_SALT_COLUMN = f"_piece_{uuid.uuid4().hex}"


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality (inner, left, semi or anti)."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class SaltPlan:
    """Salting plan for a skewed join. ``pieces`` maps each hot key's hash to its number of salt buckets."""

    on: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def for_keys(cls, df: DataFrame, on: Sequence[str]) -> SaltPlan:
        """Detect hot keys from a sample. Sampling affects partition balance but never the join result.

        Only about two keys per shuffle partition can be hot, regardless of input size.
        """
        row_count = df.count()
        if row_count == 0:
            return cls(on, {})
        num_partitions = shuffle_partitions(df.sparkSession)
        avg_load = min(row_count / num_partitions, SAMPLED_ROWS_PER_PARTITION)
        sample = df.select(F.xxhash64(*on).alias("key")).sample(
            min(1.0, avg_load * num_partitions / row_count), seed=0
        )
        hot_keys = (
            sample.groupBy("key")
            .count()
            .filter(F.col("count") > max(HOT_KEY_LOAD_THRESHOLD * avg_load, 1))
        )
        return cls(
            on,
            {
                key: min(count, math.ceil(count / (SALT_BUCKET_LOAD * avg_load)))
                for key, count in hot_keys.collect()
            },
        )

    @property
    def keys(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.on, _SALT_COLUMN] if self.pieces else list(self.on)

    def deal(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each fact row a salt bucket by hashing ``spread_by``, so task retries are deterministic."""
        if not self.pieces:
            return facts
        return facts.withColumn(
            _SALT_COLUMN,
            F.zeroifnull(
                F.pmod(F.xxhash64(*spread_by), self._piece_count()).cast("int")
            ),
        )

    def copy(self, dimension: DataFrame) -> DataFrame:
        """Replicate each dimension row of a hot key once per salt bucket."""
        if not self.pieces:
            return dimension
        return dimension.withColumn(
            _SALT_COLUMN,
            F.explode(F.sequence(F.lit(0), F.zeroifnull(self._piece_count() - 1))),
        )

    def _piece_count(self) -> Column:
        """Return the number of salt buckets for the row's key, or null if the key is not hot."""
        key_hash = F.xxhash64(*self.on)
        hot_hashes = list(self.pieces)
        bucket_counts = F.map_from_arrays(
            F.lit(hot_hashes).cast("array<bigint>"), F.lit(list(self.pieces.values()))
        )
        return F.when(key_hash.isin(hot_hashes), bucket_counts[key_hash])


def in_key_sample(df: DataFrame, column: str) -> Column:
    """Return a predicate that hash-samples on ``column`` about as many rows as ``SaltPlan`` needs to detect hot keys."""
    sample_size = SAMPLED_ROWS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return F.pmod(F.xxhash64(column), F.lit(max(df.count(), 1))) < sample_size


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
    null_safe: bool = False,
    strategy: str | None = None,
) -> DataFrame:
    """Join facts to a dimension (inner, left, semi or anti), handling skewed join keys.

    A dimension within the broadcast threshold is broadcast. A larger one uses a shuffle join in
    which hot keys are salted by a hash of ``spread_by``. Setting ``strategy`` to ``merge`` or
    ``shuffle_hash`` requests that shuffle join regardless of size.

    Hot key detection scans the key columns of ``facts``. If those are expensive to compute, pass
    a materialized table with a similar key distribution as ``keys_like``.
    """

    def join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            join_null_safe(left, right, keys, how)
            if null_safe
            else left.join(right, list(keys), how)
        )

    if strategy not in (None, "merge", "shuffle_hash"):
        raise ValueError(f"{strategy} is not a kind of shuffle join")
    if not strategy and is_small(dimension):
        return join(facts, F.broadcast(dimension), on)
    salt_plan = SaltPlan.for_keys(facts if keys_like is None else keys_like, on)
    salted_dimension = (
        salt_plan.copy(dimension).hint(strategy)
        if strategy
        else salt_plan.copy(dimension)
    )
    return join(
        salt_plan.deal(facts, spread_by), salted_dimension, salt_plan.keys
    ).drop(_SALT_COLUMN)


def prefilter_dimension(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Drop most rows of a large dimension that ``facts`` does not reference, to avoid shuffling them."""
    fact_keys = facts.select(key)
    if is_small(dimension):
        return dimension
    return (
        dimension.join(F.broadcast(fact_keys.distinct()), key, "semi")
        if is_small(fact_keys)
        else split_by_bloom_filter(dimension, fact_keys)[0]
    )


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join a materialized DataFrame against ``keys`` using null-safe equality, shuffling few of its rows."""
    if is_small(keys):
        return join_null_safe(df, F.broadcast(keys), keys.columns, "anti")
    candidates, unmatched = split_by_bloom_filter(df, keys)
    if candidates is df:
        return join_dimension(
            df, keys, keys.columns, "anti", spread_by=df.columns, null_safe=True
        )
    # Most candidates are true matches, so shuffle only their keys to find the few false positives to keep.
    false_positives = materialize(
        join_null_safe(
            candidates.select(*keys.columns).distinct(), keys, keys.columns, "anti"
        )
    )
    prefiltered = (
        candidates
        if is_small(false_positives)
        else split_by_bloom_filter(candidates, false_positives)[0]
    )
    return unmatched.unionByName(
        join_dimension(
            prefiltered,
            false_positives,
            keys.columns,
            "semi",
            spread_by=df.columns,
            null_safe=True,
        )
    )


def build_key_range_filter(df: DataFrame, key: str, max_ranges: int = 128) -> Column:
    """Build a predicate of a few ranges covering all string keys in ``df``, for data skipping on sorted data."""
    keys = (
        df.select(key).dropna().withColumn("cut", F.explode(F.lit(list(_RANGE_SPLITS))))
    )
    by_prefix = keys.groupBy("cut", F.left(key, F.length(key) - F.col("cut")))
    ranges = (
        by_prefix.agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .orderBy(F.desc("cut"))
        .take(max_ranges + 1)
    )
    complete_ranges = [
        row for row in ranges if len(ranges) <= max_ranges or row.cut > ranges[-1].cut
    ]
    predicates = [
        F.col(key).between(row.low, row.high)
        for row in complete_ranges
        if row.cut == complete_ranges[-1].cut
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0] if predicates else F.lit(bool(ranges))


def flag_exists(df: DataFrame, other: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add ``flag_col``, indicating whether ``other`` has a row with the same key. Never duplicates rows."""
    existing_keys = other.select(key).distinct().withColumn(flag_col, F.lit(True))
    return df.join(existing_keys, key, "left").fillna({flag_col: False})


def join_as_of(
    df: DataFrame, changes: DataFrame, key: str, date_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: a struct of the key's latest change on or before each row's date, if any.

    Both sides are unioned into one timeline per key to avoid a range join.
    ``changes`` must have one row per key and date, and ``df`` should be aggregated to daily grain,
    so that the size of each window partition is bounded by the date range.
    """
    value_cols = [column for column in changes.columns if column not in (key, date_col)]
    timeline = df.withColumn("_is_row", F.lit(True)).unionByName(
        changes.select(
            key,
            date_col,
            F.struct(*value_cols).alias(output_col),
            F.lit(False).alias("_is_row"),
        ),
        allowMissingColumns=True,
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            output_col, F.last(output_col, ignorenulls=True).over(window)
        )
        .filter("_is_row")
        .drop("_is_row")
    )
