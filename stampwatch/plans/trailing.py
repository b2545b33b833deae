"""Read only the part of the heartbeat log needed to compute the ticks in a trailing window."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.functions.times import DAY, timestamp_ntz_literal
from stampwatch.model import HEARTBEAT_LOG
from stampwatch.operators.heartbeats import HEARTBEAT_ORDER
from stampwatch.operators.sequences import last_row_per_group
from stampwatch.state.store import TableReader

# How far before the window start to read heartbeats for all tables. Does not affect results.
LOOKBACK_MARGIN = DAY


def read_trailing_heartbeats(
    read: TableReader, after: datetime, cycles: bool = False
) -> DataFrame:
    """Read enough heartbeats to produce the same ticks after `after` as the full log would.

    If `cycles` is set, the cycles match as well. A table's first interval needs its last heartbeat
    before the window, and its first cycle needs its last tick before the window. Both are almost
    always within the lookback margin. Older rows are read only for tables where they may not be,
    such as a table recovering from an arbitrarily long outage.
    """
    recent_df = read(HEARTBEAT_LOG, since=after - LOOKBACK_MARGIN)
    window_start = timestamp_ntz_literal(after)
    observed_at = F.col("observed_at")
    source_ts = F.col("max_source_ts")
    lookback_time = F.when(observed_at <= window_start, observed_at)
    is_covered = F.count(lookback_time) > 0
    if cycles:
        # If the source timestamp advanced with no nulls in between, a tick must have occurred.
        has_advanced = (
            F.max_by(source_ts, lookback_time) > F.min_by(source_ts, lookback_time)
        ).eqNullSafe(True)
        has_no_nulls = (
            F.count_if((observed_at <= window_start) & source_ts.isNull()) == 0
        )
        is_covered = (
            has_advanced & has_no_nulls & (F.max(lookback_time) > F.min(lookback_time))
        )
    coverage_df = recent_df.groupBy("target_table").agg(
        ((F.max(observed_at) > window_start) & ~is_covered).alias("open")
    )
    if not (
        uncovered_tables := [
            row.target_table for row in coverage_df.where("open").collect()
        ]
    ):
        return recent_df
    is_older = (observed_at < timestamp_ntz_literal(after - LOOKBACK_MARGIN)) & F.col(
        "target_table"
    ).isin(uncovered_tables)
    older_df = read(HEARTBEAT_LOG).where(is_older)
    return recent_df.union(
        older_df
        if cycles
        else last_row_per_group(older_df, ["target_table"], HEARTBEAT_ORDER)
    )
