"""Skew-resistant ordered operations that never shuffle a whole group into one task.

One table can account for most of a log, so a window partitioned by table would sort most of it in
a single task. These functions split groups into bounded blocks, or aggregate before the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions import ColumnOrName, as_column
from stampwatch.functions.times import HOUR, period_index, timestamp_ntz_literal


def filter_trailing_window(
    df: DataFrame, ts_col: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return the rows with `ts_col` strictly after `as_of - lookback`. There is no upper bound."""
    return df.where(F.col(ts_col) > timestamp_ntz_literal(as_of - lookback))


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, sorted by `order_by` ascending with nulls first."""
    return _select_row_per_group(F.min, df, keys, order_by)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, sorted by `order_by` ascending with nulls first."""
    return _select_row_per_group(F.max, df, keys, order_by)


def _select_row_per_group(
    agg_fn, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return selected.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the group's preceding row (null for its first).

    `order_by` must start with a timestamp. The lag is computed within hourly blocks, and only each
    block's first and last rows go through a second, group-wide window. `where` filters the result
    and is applied early where possible.
    """
    predicate = F.lit(True) if where is None else where
    block_window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    previous_row = F.lag(F.struct(*columns)).over(block_window)
    is_boundary = F.isnull("previous") | F.isnull("_followed")
    return (
        df.withColumn("_block", period_index(order_by[0], HOUR))
        .withColumns(
            {"previous": previous_row, "_followed": F.lead("_block").over(block_window)}
        )
        .where(is_boundary | predicate)
        .withColumn("_block", F.when(~is_boundary, F.col("_block")))
        .withColumn("previous", F.coalesce("previous", previous_row))
        .where(predicate)
        .drop("_block", "_followed")
    )


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    **aggs: tuple[Callable[[ColumnOrName], Column], ColumnOrName],
) -> DataFrame:
    """Return one row per maximal streak of consecutive rows matching `condition` (gaps and islands).

    The output has the keys, `length`, `ongoing` (no later row exists in the group) and one column
    per entry in `aggs`. Each entry pairs `min`, `max` or `sum` with the value to aggregate.

    `order_by` must start with a timestamp. Streaks are found within hourly blocks, and only those
    touching a block boundary go through a second, group-wide window to be merged.
    """
    is_match = condition.eqNullSafe(True)
    ongoing = F.col("ongoing")
    block_window = Window.partitionBy("_block", *keys)

    def count_preceding_ends(*sort_cols):
        preceding_rows = block_window.orderBy(*sort_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.count_if(~ongoing).over(preceding_rows)

    def merge_segments(segments):
        """Merge segments that have the same number of preceding streak ends."""
        merge_fns = {
            "length": F.sum,
            "ongoing": F.min,
            **{n: f for n, (f, _) in aggs.items()},
        }
        by_streak = segments.groupBy("_block", *keys, "_ends")
        return by_streak.agg(
            *[merge_fn(name).alias(name) for name, merge_fn in merge_fns.items()]
        )

    # Each row starts as a segment: ongoing if it matches, otherwise empty and ending any streak.
    row_segments = df.withColumns(
        {
            "_block": period_index(order_by[0], HOUR),
            "length": is_match.cast("long"),
            "ongoing": is_match,
            **{
                name: F.when(is_match, as_column(value))
                for name, (_, value) in aggs.items()
            },
        }
    )
    is_boundary = ongoing | (F.col("_ends") == 0)
    may_end_streak = F.lag(ongoing, default=True).over(block_window.orderBy(*order_by))
    numbered = row_segments.withColumns(
        {"_ends": count_preceding_ends(*order_by), "_kept": ongoing | may_end_streak}
    )
    hourly_segments = merge_segments(numbered.where("_kept")).withColumns(
        {"_hour": F.col("_block"), "_block": F.when(~is_boundary, F.col("_block"))}
    )
    streaks = merge_segments(
        hourly_segments.withColumn("_ends", count_preceding_ends("_hour", "_ends"))
    )
    return streaks.where(F.col("length") > 0).drop("_block", "_ends")


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate for `with_window_aggregates`, over a group's preceding rows or all its rows."""

    value: Column
    merge: Callable[[str], Column]
    whole_group: bool = False


def preceding_sum(value: ColumnOrName) -> WindowAggregate:
    """Define a sum over the preceding rows, which is null if they have no non-null value."""
    return WindowAggregate(as_column(value).cast("long"), F.sum)


def preceding_max(value: ColumnOrName) -> WindowAggregate:
    """Define a maximum over the preceding rows."""
    return WindowAggregate(as_column(value), F.max)


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Define a sum over all rows of the group."""
    return WindowAggregate(as_column(value).cast("long"), F.sum, whole_group=True)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
    **aggs: WindowAggregate,
) -> DataFrame:
    """Add aggregates over each row's strictly preceding rows, or over its whole group.

    Each block of a group is first pre-aggregated to one row. A window over those few rows gives
    every block a carry row that summarises all preceding blocks. The input rows are then shuffled
    once, by block, and windowed with the carry row sorted first.

    Args:
        order_by: the columns to sort each group by, ascending.
        block: a block index, non-decreasing along `order_by`. Defaults to the hour of `order_by[0]`.
    """
    block = period_index(order_by[0], HOUR) if block is None else block
    df = df.withColumns(
        {"_block": block, **{name: agg.value for name, agg in aggs.items()}}
    )

    per_block = df.groupBy("_block", *keys).agg(
        *[agg.merge(name).alias(name) for name, agg in aggs.items()]
    )
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_exprs = {
        name: agg.merge(name).over(all_blocks if agg.whole_group else preceding_blocks)
        for name, agg in aggs.items()
    }
    carry_rows = per_block.withColumns({**carry_exprs, "_carry": F.lit(True)})

    preceding_rows = (
        Window.partitionBy("_block", *keys)
        .orderBy(F.desc("_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_exprs = {
        name: (F.first if agg.whole_group else agg.merge)(name).over(preceding_rows)
        for name, agg in aggs.items()
    }
    return (
        union_by_name([df, carry_rows])
        .withColumns(window_exprs)
        .where(F.col("_carry").isNull())
        .drop("_block", "_carry")
    )
