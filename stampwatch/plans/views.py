"""SQL views of the standard reports, and the human-readable status report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.text import (
    TABLE_NAME_WIDTH,
    TASK_KIND_WIDTH,
    format_key_values,
    pad_right,
    shown,
)
from stampwatch.functions.times import DAY, WEEK
from stampwatch.model import CHANGE_LOG, HEARTBEAT_LOG, RUN_LOG
from stampwatch.operators import cadence, freshness, latency, runs
from stampwatch.plans.trailing import read_trailing_heartbeats
from stampwatch.state.store import TableReader

SECTIONS = ["freshness", "coverage", "volume", "health", "runs"]
MAX_DISPLAYED_RUNS = 10


def register_views(read: TableReader, as_of: datetime) -> list[str]:
    """Register the seven standard reports as temporary views and return their names.

    The views reflect the state at registration time, evaluated relative to `as_of`. Registering
    again replaces them; for views that update automatically, see `publish_live_views`.
    """
    heartbeats = read(HEARTBEAT_LOG)
    changes = read(CHANGE_LOG, since=as_of - DAY)
    last_week_heartbeats = read_trailing_heartbeats(read, as_of - WEEK)
    views = {
        "current_freshness": freshness.current_freshness(heartbeats),
        "cdc_ticks": cadence.cdc_ticks(heartbeats),
        "cdc_interval_by_table_24h": cadence.cdc_interval_by_table(
            last_week_heartbeats, as_of
        ),
        "cdc_interval_by_hour_of_day_et": cadence.cdc_interval_by_hour(
            last_week_heartbeats, as_of
        ),
        "change_volume_24h": latency.change_volume(changes, as_of),
        "lag_breaches": latency.lag_breaches(changes, as_of),
        "run_health_24h": runs.run_health(read(RUN_LOG, since=as_of - DAY), as_of),
    }
    for name, report in views.items():
        report.createOrReplaceTempView(name)
    return list(views)


def status_report(read: TableReader, as_of: datetime) -> DataFrame:
    """Return the ordered lines of all five sections, each with its text and key metric columns."""
    since = as_of - DAY
    summaries = [
        _heartbeat_lines(freshness.get_freshness_and_coverage(read(HEARTBEAT_LOG))),
        _volume_lines(latency.change_volume(read(CHANGE_LOG, since=since), as_of)),
        _health_lines(runs.run_health(read(RUN_LOG, since=since), as_of)),
    ]
    # Window partitions stay small: a few lines per watched table, regardless of log size.
    section_window = Window.partitionBy("section").orderBy(
        "target_table", "kind", "status"
    )
    summary_lines = union_by_name(summaries).withColumn(
        "line_no", F.row_number().over(section_window)
    )
    run_lines = runs.recent_runs(
        read(RUN_LOG, newest_runs=MAX_DISPLAYED_RUNS), MAX_DISPLAYED_RUNS
    ).selectExpr(
        "'runs' AS section",
        "line_no",
        "target_table",
        "task_kind AS kind",
        "status",
        "rows_inserted_to_changelog AS n",
        "started_at AS line_ts",
        "CAST(NULL AS BIGINT) AS seconds",
        "summary AS line",
    )
    section_order = F.array_position(F.lit(SECTIONS), F.col("section"))
    return union_by_name([run_lines, summary_lines]).orderBy(section_order, "line_no")


def _heartbeat_lines(report: DataFrame) -> DataFrame:
    """Build each table's freshness and coverage lines in a single scan."""
    flag_counts = F.concat_ws(
        "/", *map(shown, ["cdc_i_count", "cdc_u_count", "cdc_d_count"])
    )
    freshness_columns = _build_line_columns(
        "freshness",
        format_key_values(stamp="max_source_ts", stale_sec="staleness_sec"),
        format_key_values(rows="row_count", iud=flag_counts),
        n="row_count",
        line_ts="max_source_ts",
        seconds="staleness_sec",
    )
    coverage_text = format_key_values(
        heartbeats="n", first="first_seen", last="observed_at"
    )
    coverage_columns = _build_line_columns(
        "coverage", coverage_text, n="n", line_ts="observed_at", seconds="bigint(NULL)"
    )
    return report.select(
        F.inline(F.array(F.struct(freshness_columns), F.struct(coverage_columns)))
    )


def _volume_lines(report: DataFrame) -> DataFrame:
    line_columns = _build_line_columns(
        "volume",
        F.col("change_type"),
        format_key_values(events="event_count"),
        format_key_values(
            p50_sec="p50_latency_sec",
            p95_sec="p95_latency_sec",
            max_sec="max_latency_sec",
        ),
        kind="change_type",
        n="event_count",
        seconds="max_latency_sec",
    )
    return report.select(line_columns)


def _health_lines(report: DataFrame) -> DataFrame:
    line_columns = _build_line_columns(
        "health",
        pad_right("task_kind", TASK_KIND_WIDTH),
        F.col("status"),
        format_key_values(runs="run_count", changes="total_changes_logged"),
        format_key_values(missed_windows="possibly_missed_windows"),
        format_key_values(
            avg_sec=F.format_number("avg_runtime_sec", 1), max_sec="max_runtime_sec"
        ),
        kind="task_kind",
        status="status",
        n="run_count",
        seconds="max_runtime_sec",
    )
    return report.select(line_columns)


def _build_line_columns(
    section: str, *text_parts: Column, **column_exprs: str
) -> list[Column]:
    """Build the columns of a report line. `column_exprs` maps column names to SQL expressions."""
    return [
        F.lit(section).alias("section"),
        F.col("target_table"),
        *[F.expr(expr).alias(name) for name, expr in column_exprs.items()],
        F.concat_ws(
            " ", pad_right("target_table", TABLE_NAME_WIDTH), *text_parts
        ).alias("line"),
    ]
