"""Approximate and exact percentiles, including exact ones for high-cardinality columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.functions import ColumnOrName
from stampwatch.operators.sequences import (
    preceding_sum,
    group_sum,
    with_window_aggregates,
)

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def p50_and_p95(column: ColumnOrName, suffix: str, exact: bool) -> list[Column]:
    """Return the aggregates `p50_<suffix>` and `p95_<suffix>`, which share one aggregation buffer.

    Exact percentiles are linearly interpolated and buffer one entry per distinct value. Use them
    only for low-cardinality columns, and use `with_ranks` otherwise. Whole-second gaps between
    consecutive events are always safe: they sum to the log's time span, so a year has fewer than
    8,000 distinct values.
    """
    if exact:
        percentiles = F.percentile(column, [0.5, 0.95])
    else:
        percentiles = F.percentile_approx(column, [0.5, 0.95], SKETCH_ACCURACY).cast(
            "array<double>"
        )
    return [
        percentiles[0].alias(f"p50_{suffix}"),
        percentiles[1].alias(f"p95_{suffix}"),
    ]


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_column: str, band_width: int
) -> DataFrame:
    """Add the cumulative counts `ranked_percentile` needs to an integer histogram with counts in `n`.

    No task processes more than `band_width` distinct values of a group. Nulls are not ranked.
    """
    non_null_count = F.when(F.col(value_column).isNotNull(), F.col("n"))
    bucket = F.floor(F.col(value_column) / band_width)
    return with_window_aggregates(
        histogram,
        keys,
        [value_column],
        bucket,
        below=preceding_sum(non_null_count),
        total=group_sum(non_null_count),
    )


def ranked_percentile(value_column: str, quantile: float) -> Column:
    """Return an exact, linearly interpolated percentile aggregate over `with_ranks` output."""
    position = (F.col("total") - 1) * quantile

    def value_at(rank):
        return F.max(F.when(F.coalesce("below", F.lit(0)) <= rank, F.col(value_column)))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
