"""Poller health metrics derived from the run log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.text import format_run_summary
from stampwatch.functions.times import DAY, seconds_between, timestamp_ntz_literal
from stampwatch.model import ERROR, OK, POLL_GAP_SEC, POLL_TASK, RUNNING
from stampwatch.operators.sequences import (
    preceding_max,
    preceding_sum,
    with_window_aggregates,
    find_streaks,
    filter_trailing_window,
)

TASK_KEY = ["target_table", "task_kind"]
RUN_ORDER = ["started_at", "run_id"]


def run_health(
    runs: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Aggregate recent runs by table, task and status. Unfinished runs have no runtime."""
    runtime_sec = seconds_between("started_at", "finished_at")
    recent = filter_trailing_window(runs, "started_at", as_of, lookback)
    return recent.groupBy(*TASK_KEY, "status").agg(
        F.count("*").alias("run_count"),
        F.sum("rows_inserted_to_changelog").alias("total_changes_logged"),
        F.count_if("possible_missed_window").alias("possibly_missed_windows"),
        F.avg(runtime_sec).alias("avg_runtime_sec"),
        F.max(runtime_sec).alias("max_runtime_sec"),
    )


def recent_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest `n` runs, numbered newest first, each with a one-line summary."""
    newest_first = [F.desc(name) for name in RUN_ORDER]
    latest_runs = runs.orderBy(*newest_first).limit(n)
    return latest_runs.select(
        F.row_number()
        .over(Window.orderBy(*newest_first))
        .cast("long")
        .alias("line_no"),
        *[name for name in runs.columns if name != "run_id"],
        format_run_summary().alias("summary"),
    )


def latest_open_runs(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return each task's latest unfinished run, flagged `abandoned` if another started later."""
    is_open = F.col("status") == RUNNING
    per_task = runs.groupBy(*TASK_KEY).agg(
        F.max(F.when(is_open, F.struct(*RUN_ORDER))).alias("open"),
        F.count_if(is_open).alias("open_runs"),
        F.max("started_at").alias("last_started_at"),
    )
    return per_task.where(F.col("open_runs") > 0).select(
        *TASK_KEY,
        "open.run_id",
        "open.started_at",
        "open_runs",
        seconds_between("open.started_at", timestamp_ntz_literal(as_of)).alias(
            "open_sec"
        ),
        (F.col("last_started_at") > F.col("open.started_at")).alias("abandoned"),
    )


def explain_missed_windows(
    runs: DataFrame, max_gap_sec: int = POLL_GAP_SEC
) -> DataFrame:
    """Classify each missed-window flag by the time since the task's previous successful run.

    The cause is `cold_start` if there is no such run, `polling_gap` if the gap exceeds
    `max_gap_sec`, and `slow_source` if polling was on time and the jump came from the source.
    """
    is_ok = F.col("status") == OK
    is_flagged = F.col("possible_missed_window")
    timeline = with_window_aggregates(
        runs.where(is_ok | is_flagged),
        TASK_KEY,
        RUN_ORDER,
        prev_ok_started_at=preceding_max(F.when(is_ok, F.col("started_at"))),
    )
    gap_sec = seconds_between("prev_ok_started_at", "started_at")
    cause = (
        F.when(F.isnull("prev_ok_started_at"), "cold_start")
        .when(gap_sec > max_gap_sec, "polling_gap")
        .otherwise("slow_source")
    )
    return timeline.where(is_flagged).select(
        "run_id",
        "target_table",
        "started_at",
        "prev_ok_started_at",
        gap_sec.alias("gap_sec"),
        cause.alias("cause"),
    )


def error_streaks(runs: DataFrame) -> DataFrame:
    """Return each task's streaks of consecutive failed runs. Any other status ends a streak."""
    streaks = find_streaks(
        runs.select(*TASK_KEY, *RUN_ORDER, "status", "error_msg"),
        TASK_KEY,
        RUN_ORDER,
        F.col("status") == ERROR,
        first=(F.min, F.struct(*RUN_ORDER)),
        last=(F.max, F.struct(*RUN_ORDER, "error_msg")),
    )
    return streaks.select(
        *TASK_KEY,
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.started_at").alias("first_started_at"),
        F.col("last.started_at").alias("last_started_at"),
        F.col("length").alias("error_count"),
        F.col("last.error_msg").alias("last_error_msg"),
        "ongoing",
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that started while earlier runs of the same task were still in progress.

    A sweep line avoids a self-join: each start increments a running count and each finish
    decrements it, with finishes sorted before starts at the same timestamp. Unfinished runs do not
    count as in progress.
    """
    is_start = F.col("is_start")
    has_duration = F.col("finished_at") > F.col("started_at")
    events = runs.withColumn("is_start", F.explode(F.lit([True, False]))).where(
        is_start | has_duration
    )
    event_time = F.when(is_start, F.col("started_at")).otherwise(F.col("finished_at"))
    timeline = with_window_aggregates(
        events.withColumn("moment", event_time),
        TASK_KEY,
        ["moment", "is_start", "run_id"],
        earlier_running=preceding_sum(F.when(~is_start, -1).when(has_duration, 1)),
        busy_until=preceding_max("finished_at"),
    )
    return timeline.where(is_start & (F.col("earlier_running") > 0)).select(
        "run_id", *TASK_KEY, "started_at", "earlier_running", "busy_until"
    )


def polling_gaps(
    heartbeats: DataFrame,
    runs: DataFrame,
    as_of: datetime,
    max_gap_sec: int = POLL_GAP_SEC,
) -> DataFrame:
    """Return the periods up to `as_of` in which a table had no heartbeat for over `max_gap_sec`.

    The cause is `runs_failed` if polls were attempted strictly within the gap, else `not_started`.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    event_time = F.col("moment")
    is_heartbeat = F.col("is_reading")
    heartbeat_events = union_by_name(
        [
            heartbeats.select(
                "target_table", F.least("observed_at", as_of_ts).alias("moment")
            ),
            heartbeats.select("target_table").distinct().withColumn("moment", as_of_ts),
        ]
    ).withColumn("is_reading", F.lit(True))
    failure_events = runs.where(
        (F.col("task_kind") == POLL_TASK) & (F.col("status") != OK)
    ).select(
        "target_table",
        F.col("started_at").alias("moment"),
        F.lit(False).alias("is_reading"),
    )
    # A heartbeat and all failures since the previous heartbeat share the same `gap_start`.
    timeline = with_window_aggregates(
        union_by_name([heartbeat_events, failure_events]).withColumn(
            "is_failure", ~is_heartbeat
        ),
        ["target_table"],
        ["moment", "is_failure"],
        gap_start=preceding_max(F.when(is_heartbeat, event_time)),
    )
    belongs_to_gap = F.when(
        is_heartbeat, seconds_between("gap_start", event_time) > max_gap_sec
    ).otherwise(event_time > F.col("gap_start"))
    gaps = (
        timeline.where(belongs_to_gap)
        .groupBy("target_table", "gap_start")
        .agg(
            F.max(F.when(is_heartbeat, event_time)).alias("gap_end"),
            F.count_if("is_failure").alias("failed_runs"),
        )
    )
    return gaps.where(F.isnotnull("gap_end")).select(
        "target_table",
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_sec"),
        "failed_runs",
        F.when(F.col("failed_runs") > 0, "runs_failed")
        .otherwise("not_started")
        .alias("cause"),
        (F.col("gap_end") == as_of_ts).alias("ongoing"),
    )
