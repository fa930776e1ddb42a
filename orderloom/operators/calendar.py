"""Window helpers for daily time series.

The windows expect one row per day (and group), so the size of a window partition is bounded by
the date range regardless of order volume.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.runtime.scratch import materialize


def day_range_window(
    date_col: str, start: int, end: int, *partition_by: str
) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` calendar days relative to each row's date.

    Missing days do not widen the frame, and rows with a null date share a frame only with each other.
    """
    return (
        Window.partitionBy(*partition_by)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )


def cumulative_window(order_by: str, *partition_by: str) -> WindowSpec:
    """Return a window over all rows of the partition up to and including the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def count_rolling_active_keys(
    events: DataFrame,
    key: str,
    date_col: str,
    windows: Mapping[str, int],
    sparse: bool = False,
) -> DataFrame:
    """Compute exact rolling distinct key counts for every day from the first event to the last.

    ``windows`` maps each output column to its trailing window length in days, including the current
    day. ``ever_active`` is the cumulative distinct count. A ``sparse`` result contains only days with
    events and their month ends, so an outlier date in the year 9999 adds just two rows.

    A key enters a count when it is active after a gap longer than the window, and exits once the
    window has elapsed without another event. The counts are running sums of these entries and
    exits, so the cost does not grow with the window length.
    """
    key_window = Window.partitionBy(key).orderBy(date_col)
    gaps = (
        events.select(key, date_col)
        .distinct()
        .select(
            date_col,
            F.datediff(date_col, F.lag(date_col).over(key_window)).alias("before"),
            F.datediff(F.lead(date_col).over(key_window), date_col).alias("after"),
        )
    )
    counters = [
        F.count_if(F.isnull(gap_col) | (F.col(gap_col) > days)).alias(
            f"{name}_{direction}"
        )
        for name, days in windows.items()
        for gap_col, direction in (("before", "entries"), ("after", "exits"))
    ]
    deltas = materialize(
        gaps.groupBy(date_col).agg(
            F.count_if(F.isnull("before")).alias("ever_active"), *counters
        )
    )
    if sparse:
        month_ends = deltas.select(
            F.least(F.last_day(date_col), deltas.agg(F.max(date_col)).scalar())
        )
        date_spine = deltas.select(date_col).union(month_ends).distinct()
    else:
        date_spine = deltas.agg(
            F.sequence(F.min(date_col), F.max(date_col)).alias("days")
        ).select(F.explode("days").alias(date_col))

    def running_sum(column: str, lag_days: int) -> Column:
        return F.zeroifnull(
            F.sum(column).over(
                day_range_window(date_col, Window.unboundedPreceding, -lag_days)
            )
        )

    return date_spine.join(deltas, date_col, "left").select(
        date_col,
        running_sum("ever_active", 0).alias("ever_active"),
        *[
            (
                running_sum(f"{name}_entries", 0) - running_sum(f"{name}_exits", days)
            ).alias(name)
            for name, days in windows.items()
        ],
    )
