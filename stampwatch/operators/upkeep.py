"""State maintenance: compaction, pruning, repair and retention."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    seconds_between,
    shift_timestamp,
    timestamp_ntz_literal,
)
from stampwatch.model import (
    CHANGE_LOG,
    COUNT,
    EVENT_KEY,
    HEARTBEAT_LOG,
    ROW_KEY,
    TEXT,
    TIME,
    StateTable,
    build_schema,
)
from stampwatch.operators.detection import (
    filter_insert_window,
    insert_window_start,
    drop_null_keys,
)
from stampwatch.operators.latency import LATENCY, VOLUME_KEY
from stampwatch.operators.sequences import first_row_per_group, last_row_per_group
from stampwatch.sources.watch_list import WatchList, is_watched

# Per log: (timestamp column, column that should hold the seconds from it to `observed_at`).
DURATION_COLUMNS_BY_LOG = {
    CHANGE_LOG: ("source_lastupdateddate", LATENCY),
    HEARTBEAT_LOG: ("max_source_ts", "staleness_sec"),
}

SUMMARY_SCHEMA = build_schema(
    tier=TEXT,
    target_table=TEXT,
    change_type=TEXT,
    period_start=TIME,
    event_count=COUNT,
    latency_count=COUNT,
    sum_latency_sec=COUNT,
    max_latency_sec=COUNT,
)


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention periods for raw events, hourly summaries and daily summaries."""

    detail: timedelta = 30 * DAY
    hourly: timedelta = 90 * DAY
    daily: timedelta = 365 * DAY


def compact_change_log(
    changes: DataFrame, as_of: datetime, retention: timedelta = RetentionPolicy.detail
) -> DataFrame:
    """Deduplicate the change log and drop expired events that change detection does not need.

    The log also serves as detector state, so the event with the latest source timestamp per key and
    change type is kept regardless of age, as are events with a null timestamp. Otherwise, flagged
    and hard-deleted rows would be detected again.
    """
    deduplicated = first_row_per_group(changes, EVENT_KEY, ["observed_at", "change_id"])
    is_recent = F.col("observed_at") > timestamp_ntz_literal(as_of - retention)
    detector_state = last_row_per_group(
        deduplicated.withColumn("_unstamped", F.isnull("source_lastupdateddate")),
        [*ROW_KEY, "change_type", "_unstamped"],
        ["source_lastupdateddate"],
    )
    return union_by_name(
        [
            deduplicated.where(is_recent),
            detector_state.where(~is_recent).drop("_unstamped"),
        ]
    )


def prune_seen_keys(
    seen_keys: DataFrame,
    fact_rows: DataFrame | None,
    fact_specs: WatchList,
    as_of: datetime,
) -> DataFrame:
    """Deduplicate the seen keys and drop fact keys that no future poll can encounter.

    A fact key is dropped if it was first seen before the lookback window and has no row within it.
    All other keys are kept, since a rebuild can move any status table row back into the insert window.
    """
    key_dfs = [
        seen_keys.withColumnRenamed("pk_value", "row_pk").withColumn(
            "stored", F.lit(True)
        )
    ]
    if fact_rows is not None:
        recent_rows = drop_null_keys(
            filter_insert_window(fact_rows, fact_specs, {}, as_of)
        )
        key_dfs.append(recent_rows.select(*ROW_KEY, F.lit(False).alias("stored")))
    is_recently_seen = F.col("first_seen_at") > insert_window_start(
        fact_specs, {}, as_of
    )
    return (
        union_by_name(key_dfs)
        .groupBy(*ROW_KEY)
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("stored").alias("stored"),
            F.max(~F.col("stored")).alias("in_window"),
        )
        .where(
            F.col("stored")
            & (~is_watched(fact_specs) | F.col("in_window") | is_recently_seen)
        )
        .select("target_table", F.col("row_pk").alias("pk_value"), "first_seen_at")
    )


def _skew_hours(log: StateTable) -> Column:
    """Return the stored duration's error in hours, or null if it is zero or not a whole number."""
    ts_col, duration_col = DURATION_COLUMNS_BY_LOG[log]
    error_sec = F.col(duration_col) - seconds_between(ts_col, "observed_at")
    return F.when(
        (error_sec != 0) & (error_sec % 3600 == 0), (error_sec / 3600).cast("long")
    )


def zone_skew(rows: DataFrame, log: StateTable) -> DataFrame:
    """Count log rows whose duration was skewed by a non-UTC session, per table and hour offset."""
    return (
        rows.withColumns(
            {"log_name": F.lit(log.name), "offset_hours": _skew_hours(log)}
        )
        .where(F.isnotnull("offset_hours"))
        .groupBy("log_name", "target_table", "offset_hours")
        .agg(
            F.count("*").alias("rows_repaired"),
            F.min("observed_at").alias("first_observed_at"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )


def repair_zone_skew(rows: DataFrame, log: StateTable) -> DataFrame:
    """Correct the durations of the rows counted by `zone_skew`, leaving all else unchanged."""
    _, duration_col = DURATION_COLUMNS_BY_LOG[log]
    return rows.withColumn(
        duration_col,
        F.col(duration_col) - 3600 * F.coalesce(_skew_hours(log), F.lit(0)),
    )


def events_to_summaries(changes: DataFrame, tier: Column) -> DataFrame:
    """Convert each event to a single-event summary row whose period starts at `observed_at`."""
    return changes.select(
        tier.alias("tier"),
        *VOLUME_KEY,
        F.col("observed_at").alias("period_start"),
        "change_id",
        F.lit(1).cast("long").alias("event_count"),
        F.isnotnull(LATENCY).cast("long").alias("latency_count"),
        F.col(LATENCY).alias("sum_latency_sec"),
        F.col(LATENCY).alias("max_latency_sec"),
    )


def build_summary_tiers(
    expired_events: DataFrame,
    existing_summaries: DataFrame | None,
    as_of: datetime,
    policy: RetentionPolicy,
) -> DataFrame:
    """Roll up events that have expired from the detail tier into the hourly and daily tiers.

    Events are assigned a tier by age. Existing summaries cannot be split, so each moves to the next
    tier, or is dropped, only once its whole period is past its tier's cutoff.
    """
    hourly_cutoff = timestamp_ntz_literal(as_of - policy.hourly)
    daily_cutoff = timestamp_ntz_literal(as_of - policy.daily)
    observed_at = F.col("observed_at")
    period_start = F.col("period_start")
    is_hourly = F.col("tier") == "hourly"
    event_tier = F.when(observed_at > hourly_cutoff, "hourly").otherwise("daily")
    summary_dfs = [
        events_to_summaries(
            expired_events.where(observed_at > daily_cutoff), event_tier
        )
    ]
    if existing_summaries is not None:
        summary_tier = F.when(
            is_hourly & (shift_timestamp(period_start, HOUR) > hourly_cutoff), "hourly"
        )
        retained = existing_summaries.where(
            shift_timestamp(floor_timestamp(period_start, DAY), DAY) > daily_cutoff
        )
        summary_dfs.append(retained.withColumn("tier", summary_tier.otherwise("daily")))
    bucket_start = F.when(is_hourly, floor_timestamp(period_start, HOUR)).otherwise(
        floor_timestamp(period_start, DAY)
    )
    return (
        union_by_name(summary_dfs)
        .groupBy("tier", *VOLUME_KEY, bucket_start.alias("period_start"))
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("latency_count").alias("latency_count"),
            F.sum("sum_latency_sec").alias("sum_latency_sec"),
            F.max("max_latency_sec").alias("max_latency_sec"),
        )
    )
