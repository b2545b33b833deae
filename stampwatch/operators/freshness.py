"""Freshness metrics for each table, derived from the heartbeat log.

Staleness is always recomputed from a heartbeat's `max_source_ts` and `observed_at`. The stored
value is unreliable, because a writer with a non-UTC session time zone offset it by hours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.functions.times import seconds_between
from stampwatch.model import SLA_BREACH_SEC
from stampwatch.operators.heartbeats import HEARTBEAT_ORDER
from stampwatch.operators.sequences import (
    last_row_per_group,
    find_streaks,
    with_previous_row,
)


def staleness() -> Column:
    """Return the seconds from a heartbeat's max source timestamp to its observation time."""
    return seconds_between("max_source_ts", "observed_at")


def current_freshness(heartbeats: DataFrame) -> DataFrame:
    """Return each table's latest heartbeat, regardless of age. Also supports streaming input."""
    latest = last_row_per_group(
        heartbeats.drop("staleness_sec"), ["target_table"], HEARTBEAT_ORDER
    )
    return latest.select(
        "target_table",
        "source_ts_column",
        "max_source_ts",
        "observed_at",
        staleness().alias("staleness_sec"),
        "row_count",
        "cdc_i_count",
        "cdc_u_count",
        "cdc_d_count",
    )


def stalest_tables(heartbeats: DataFrame) -> DataFrame:
    """Rank tables by descending staleness, with null source timestamps first."""
    timestamps = heartbeats.select("target_table", "max_source_ts", *HEARTBEAT_ORDER)
    latest = last_row_per_group(timestamps, ["target_table"], HEARTBEAT_ORDER)
    # An unpartitioned window is safe here: it has one row per watched table, whatever the log size.
    rank_window = Window.orderBy(F.desc_nulls_first("staleness_sec"), "target_table")
    return latest.withColumn("staleness_sec", staleness()).select(
        F.row_number().over(rank_window).cast("long").alias("stale_rank"),
        "target_table",
        "max_source_ts",
        "observed_at",
        "staleness_sec",
    )


def heartbeat_coverage(heartbeats: DataFrame) -> DataFrame:
    """Return each table's heartbeat count and its first and last observation times."""
    return heartbeats.groupBy("target_table").agg(
        F.count("*").alias("n"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
    )


def get_freshness_and_coverage(heartbeats: DataFrame) -> DataFrame:
    """Return each table's latest heartbeat, with `n` and `first_seen` as in `heartbeat_coverage`."""
    metric_cols = [
        "max_source_ts",
        "row_count",
        "cdc_i_count",
        "cdc_u_count",
        "cdc_d_count",
    ]
    table_stats = heartbeats.groupBy("target_table").agg(
        F.max(F.struct(*HEARTBEAT_ORDER, *metric_cols)).alias("newest"),
        F.count("*").alias("n"),
        F.min("observed_at").alias("first_seen"),
    )
    flattened = table_stats.select("target_table", "newest.*", "n", "first_seen")
    return flattened.withColumn("staleness_sec", staleness())


def source_stalls(
    heartbeats: DataFrame, threshold_sec: int = SLA_BREACH_SEC
) -> DataFrame:
    """Return each table's streaks of consecutive heartbeats with staleness over `threshold_sec`."""
    stalls = find_streaks(
        heartbeats.select(
            "target_table", *HEARTBEAT_ORDER, staleness().alias("staleness_sec")
        ),
        ["target_table"],
        HEARTBEAT_ORDER,
        F.col("staleness_sec") > threshold_sec,
        first=(F.min, F.struct(*HEARTBEAT_ORDER)),
        last_observed_at=(F.max, "observed_at"),
        max_staleness_sec=(F.max, "staleness_sec"),
    )
    return stalls.select(
        "target_table",
        F.col("first.heartbeat_id").alias("first_heartbeat_id"),
        F.col("first.observed_at").alias("first_observed_at"),
        "last_observed_at",
        F.col("length").alias("heartbeat_count"),
        "max_staleness_sec",
        "ongoing",
    )


def source_regressions(heartbeats: DataFrame, max_loss_ratio: float = 0.1) -> DataFrame:
    """Return the heartbeats at which a table regressed compared with the previous heartbeat.

    `kind` is `emptied` (no rows left), `shrank` (lost more than `max_loss_ratio` of its rows) or
    `stamp_fell` (max source timestamp decreased). These suggest a partial or rolled-back load, and
    a sweep run at such a time logs false deletes.
    """
    row_count = F.col("row_count")
    prev_row_count = F.col("previous.row_count")
    regression_type = (
        F.when((row_count == 0) & (prev_row_count > 0), "emptied")
        .when(prev_row_count - row_count > max_loss_ratio * prev_row_count, "shrank")
        .when(F.col("max_source_ts") < F.col("previous.max_source_ts"), "stamp_fell")
    )
    lag_cols = ["row_count", "max_source_ts"]
    regressions = with_previous_row(
        heartbeats,
        ["target_table"],
        HEARTBEAT_ORDER,
        lag_cols,
        regression_type.isNotNull(),
    )
    return regressions.select(
        "heartbeat_id",
        "target_table",
        "observed_at",
        regression_type.alias("kind"),
        (prev_row_count - row_count).alias("rows_lost"),
        seconds_between("max_source_ts", "previous.max_source_ts").alias(
            "stamp_fell_sec"
        ),
    )
