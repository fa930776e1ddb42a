"""Distributed window functions for groups of any size, up to the whole table.

Spark evaluates a window partition in one task, so a ranking of all customers or the purchase
history of a shared guest account would not be distributed. A ``DistributedWindow`` range-partitions
the rows into evenly sized slices instead, evaluates the window within each slice, and adjusts the
result with values carried over from other slices. The carry-over is at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.joins import join_null_safe, join_dimension
from orderloom.runtime.scratch import materialize
from orderloom.runtime.sizing import shuffle_partitions

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
_CARRY_COLUMN = "_carry"
# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_IDS_PER_TASK = 2**33


@dataclass(frozen=True)
class DistributedWindow:
    """Chainable window functions over ordered groups. Each adds one column; ``rows`` returns the result."""

    _sliced: DataFrame
    _extended: DataFrame
    _group: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str],
        group_by: Sequence[str] = (),
    ) -> DistributedWindow:
        """Create a window over ``df``. End ``order_by`` with a unique key so ties can be split across slices."""
        sort_keys = [*group_by, *order_by]
        sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        position_columns = {
            _SLICE_COLUMN: F.spark_partition_id(),
            _POSITION_COLUMN: F.monotonically_increasing_id() % _IDS_PER_TASK,
        }
        # Range bounds are sampled, so materialize the slices to keep them stable for downstream use.
        sliced_df = materialize(sorted_df.withColumns(position_columns))
        return cls(sliced_df, sliced_df, tuple(group_by))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns. Row order is not guaranteed."""
        return self._extended.drop(_SLICE_COLUMN, _POSITION_COLUMN)

    def ahead(
        self, output_column: str, weight: str | None = None, ties: Sequence[str] = ()
    ) -> DistributedWindow:
        """Add the count of preceding rows in the group, or the sum of their ``weight`` (0 if there are none).

        ``ties`` lists the leading sort columns; rows with equal values in them are peers and do not
        count as preceding one another.
        """
        result_df = self._sum_ahead(self._extended, output_column, weight, self._group)
        if ties:
            peer_sums_df = self._sum_ahead(
                result_df, "_tied", weight, (*self._group, *ties)
            )
            result_df = peer_sums_df.withColumn(
                output_column, F.col(output_column) - F.col("_tied")
            ).drop("_tied")
        return replace(self, _extended=result_df)

    def overall(
        self, output_column: str, weight: str | None = None
    ) -> DistributedWindow:
        """Add the group's row count, or its sum of ``weight`` (0 if all weights are null)."""
        totals_df = self._sliced.groupBy(*self._group).agg(
            F.zeroifnull(_sum_or_count(weight)).alias(output_column)
        )
        if not self._group:
            return replace(
                self,
                _extended=self._extended.withColumn(output_column, totals_df.scalar()),
            )
        joined_df = join_dimension(
            self._extended,
            totals_df,
            self._group,
            spread_by=[_POSITION_COLUMN],
            keys_like=self._sliced,
            null_safe=True,
        )
        return replace(self, _extended=joined_df)

    def previous(self, output_column: str, value: Column) -> DistributedWindow:
        """Add ``value`` from the previous row, like ``lag``; null for the first row of a group."""
        return self._neighbour(
            output_column, value, F.col(_SLICE_COLUMN), F.col(_POSITION_COLUMN)
        )

    def following(self, output_column: str, value: Column) -> DistributedWindow:
        """Add ``value`` from the next row, like ``lead``; null for the last row of a group."""
        return self._neighbour(
            output_column, value, -F.col(_SLICE_COLUMN), -F.col(_POSITION_COLUMN)
        )

    def _sum_ahead(
        self,
        df: DataFrame,
        output_column: str,
        weight: str | None,
        group_by: Sequence[str],
    ) -> DataFrame:
        local_prefix_sum = F.col(_POSITION_COLUMN)
        if weight or group_by:
            df = _partition_for_window(df, group_by)
            local_prefix_sum = F.zeroifnull(
                _sum_or_count(weight).over(
                    _preceding_rows_window(_POSITION_COLUMN, _SLICE_COLUMN, *group_by)
                )
            )
        joined_df = join_null_safe(
            df,
            F.broadcast(self._carried_sums(weight, group_by)),
            [_SLICE_COLUMN, *group_by],
            "left",
        )
        return joined_df.withColumn(
            output_column, local_prefix_sum + F.zeroifnull(_CARRY_COLUMN)
        ).drop(_CARRY_COLUMN)

    def _carried_sums(self, weight: str | None, group_by: Sequence[str]) -> DataFrame:
        """Sum each group over preceding slices. Only a group at the start of a slice can span multiple slices."""
        boundary_groups_df = self._sliced.filter(F.col(_POSITION_COLUMN) == 0).select(
            *group_by
        )
        spanning_df = (
            join_null_safe(
                self._sliced, F.broadcast(boundary_groups_df), group_by, "semi"
            )
            if group_by
            else self._sliced
        )
        partial_sums_df = spanning_df.groupBy(_SLICE_COLUMN, *group_by).agg(
            _sum_or_count(weight).alias("_part")
        )
        return partial_sums_df.select(
            _SLICE_COLUMN,
            *group_by,
            F.sum("_part")
            .over(_preceding_rows_window(_SLICE_COLUMN, *group_by))
            .alias(_CARRY_COLUMN),
        )

    def _neighbour(
        self, output_column: str, value: Column, slice_order: Column, row_order: Column
    ) -> DistributedWindow:
        group_key = F.struct(F.lit(True).alias("_all"), *self._group)
        keyed_value = F.struct(group_key.alias("group"), value.alias("value"))
        # One row per slice, holding the boundary row of the adjacent slice.
        boundaries_df = (
            self._sliced.groupBy(_SLICE_COLUMN)
            .agg(F.max_by(keyed_value, row_order).alias("_edge"))
            .select(
                _SLICE_COLUMN,
                F.lag("_edge").over(Window.orderBy(slice_order)).alias(_CARRY_COLUMN),
            )
        )
        slice_window = Window.partitionBy(_SLICE_COLUMN, *self._group).orderBy(
            row_order
        )
        boundary_value = F.when(
            F.col(_CARRY_COLUMN)["group"] == group_key, F.col(_CARRY_COLUMN)["value"]
        )
        adjacent_value = F.when(
            F.row_number().over(slice_window) == 1, boundary_value
        ).otherwise(F.lag(value).over(slice_window))
        joined_df = _partition_for_window(self._extended, self._group).join(
            F.broadcast(boundaries_df), _SLICE_COLUMN, "left"
        )
        return replace(
            self,
            _extended=joined_df.withColumn(output_column, adjacent_value).drop(
                _CARRY_COLUMN
            ),
        )


def _sum_or_count(weight: str | None) -> Column:
    return F.sum(weight) if weight else F.count("*")


def _preceding_rows_window(order_by: str, *group_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _partition_for_window(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Repartition ungrouped rows by slice id, since hash partitioning could send several whole slices to one task."""
    return (
        df
        if group_by
        else df.repartitionById(shuffle_partitions(df.sparkSession), _SLICE_COLUMN)
    )
