"""Reconciliation checks between the logs, and integrity checks on the state tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.model import (
    CHANGE_LOG,
    EVENT_KEY,
    HEARTBEAT_LOG,
    INSERT,
    PK_SNAPSHOT,
    POLL_TASK,
    RUN_LOG,
    RUNNING,
    SEEN_PKS,
    SWEEP_TASK,
    WATERMARK_STATE,
)
from stampwatch.operators.detection import has_silent_delete_flag
from stampwatch.operators.heartbeats import HEARTBEAT_ORDER, WATERMARK_KEY
from stampwatch.operators.joins import lookup_join, salted_join
from stampwatch.operators.runs import TASK_KEY
from stampwatch.operators.sequences import (
    preceding_sum,
    last_row_per_group,
    with_window_aggregates,
)
from stampwatch.state.folders import materialize
from stampwatch.state.store import TableReader

# Tie-break order for equal timestamps, so events at a run's start or finish count toward that run.
_START, _EVENTS, _FINISH = -1, 0, 1


def run_count_reconciliation(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return finished runs whose reported event count differs from the count logged during the run.

    Silent deletes are attributed to sweeps and all other events to polls. To avoid a range join,
    a run's count is the running total of events at its finish minus the total at its start.
    """
    run_columns = ["run_id", *TASK_KEY, "started_at", "reported_events"]
    boundaries = F.array(
        F.struct(F.col("started_at").alias("moment"), F.lit(_START).alias("role")),
        F.struct(F.col("finished_at").alias("moment"), F.lit(_FINISH).alias("role")),
    )
    run_boundaries_df = (
        runs.where(
            F.col("task_kind").isin(POLL_TASK, SWEEP_TASK) & F.isnotnull("finished_at")
        )
        .withColumn(
            "reported_events", F.coalesce("rows_inserted_to_changelog", F.lit(0))
        )
        .select(*run_columns, F.inline(boundaries))
    )
    task_kind = F.when(has_silent_delete_flag(), SWEEP_TASK).otherwise(POLL_TASK)
    event_counts_df = changes.groupBy(
        "target_table",
        task_kind.alias("task_kind"),
        F.col("observed_at").alias("moment"),
    ).agg(F.count("*").alias("events"), F.lit(_EVENTS).alias("role"))
    timeline_df = with_window_aggregates(
        union_by_name([run_boundaries_df, event_counts_df]),
        TASK_KEY,
        ["moment", "role"],
        so_far=preceding_sum("events"),
    )
    logged_count = F.greatest(F.sum(F.col("role") * F.col("so_far")), F.lit(0))
    return (
        timeline_df.where(F.col("role") != _EVENTS)
        .groupBy(*run_columns)
        .agg(logged_count.alias("logged_events"))
        .where(F.col("logged_events") != F.col("reported_events"))
    )


def row_count_reconciliation(heartbeats: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconcile each table's row count change between end-of-day heartbeats with the change log.

    `unexplained` is negative for undetected deletes and positive for undetected inserts.
    Flagged (soft) deletes remain in the source, so they do not affect the row count.
    """
    period_key = ["target_table", "close_day"]
    row_counts_df = heartbeats.select(
        "target_table",
        F.to_date("observed_at").alias("close_day"),
        "row_count",
        *HEARTBEAT_ORDER,
    )
    # Each window partition holds only one row per calendar day.
    daily_window = Window.partitionBy("target_table").orderBy("close_day")
    periods_df = materialize(
        last_row_per_group(row_counts_df, period_key, HEARTBEAT_ORDER)
        .select(
            *period_key,
            "row_count",
            (F.col("row_count") - F.lag("row_count").over(daily_window)).alias(
                "row_delta"
            ),
            F.lag("observed_at").over(daily_window).alias("opened_at"),
            F.col("observed_at").alias("closed_at"),
        )
        .where(F.isnotnull("opened_at"))
    )
    # Explode each period into its days to get an equi-join with at most two matches per event.
    period_days_df = periods_df.withColumn(
        "day", F.explode(F.sequence(F.to_date("opened_at"), "close_day"))
    )
    is_insert = F.col("change_type") == INSERT
    is_silent_delete = has_silent_delete_flag()
    observed_at = F.col("observed_at")
    events_df = changes.where(is_insert | is_silent_delete).withColumn(
        "day", F.to_date(observed_at)
    )
    changed_keys_df = (
        lookup_join(
            events_df, period_days_df, ["target_table", "day"], spread_by="change_id"
        )
        .where((observed_at > F.col("opened_at")) & (observed_at <= F.col("closed_at")))
        .groupBy("row_pk", *period_key)
        .agg(
            F.max(is_insert).alias("inserted"),
            F.max(is_silent_delete).alias("vanished"),
        )
    )
    daily_df = (
        union_by_name([periods_df, changed_keys_df])
        .groupBy(*period_key)
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("row_delta").alias("row_delta"),
            F.count_if("inserted").alias("inserted_keys"),
            F.count_if("vanished").alias("vanished_keys"),
        )
    )
    return daily_df.withColumn(
        "unexplained", F.expr("row_delta - inserted_keys + vanished_keys")
    )


def state_audit(read_table: TableReader) -> DataFrame:
    """Count violations, per check and table, of the constraints that Parquet cannot enforce."""
    changes = read_table(CHANGE_LOG)
    heartbeats = read_table(HEARTBEAT_LOG)
    check_results = [
        _check_duplicate_events(changes),
        _check_key_sets(read_table(SEEN_PKS), read_table(PK_SNAPSHOT), changes),
        _check_heartbeats(heartbeats, read_table(WATERMARK_STATE)),
        _check_abandoned_runs(read_table(RUN_LOG)),
    ]
    return union_by_name(check_results).where(F.col("violations") > 0)


def _aggregate_violations(df: DataFrame, **checks: Column) -> DataFrame:
    counts_df = df.groupBy("target_table").agg(
        *[expr.alias(name) for name, expr in checks.items()]
    )
    violations_df = counts_df.unpivot(
        "target_table", list(checks), "check_name", "violations"
    )
    return violations_df.select("check_name", "target_table", "violations")


def _check_duplicate_events(changes: DataFrame) -> DataFrame:
    event_counts_df = changes.groupBy(*EVENT_KEY).count()
    return _aggregate_violations(
        event_counts_df, repeated_event=F.sum(F.col("count") - 1)
    )


def _check_key_sets(
    seen_keys: DataFrame, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    key_columns = ["pk_value", "target_table"]
    inserts_df = changes.where(F.col("change_type") == INSERT).withColumnRenamed(
        "row_pk", "pk_value"
    )
    key_sets = {"seen": seen_keys, "snapshot": snapshot, "inserted": inserts_df}
    key_counts_df = (
        union_by_name(
            df.select(*key_columns, F.lit(True).alias(name))
            for name, df in key_sets.items()
        )
        .groupBy(*key_columns)
        .agg(*[F.count(name).alias(name) for name in key_sets])
    )
    return _aggregate_violations(
        key_counts_df,
        repeated_seen_key=F.expr("sum(greatest(seen - 1, 0))"),
        repeated_snapshot_key=F.expr("sum(greatest(snapshot - 1, 0))"),
        snapshot_not_seen=F.expr("count_if(snapshot > 0 AND seen = 0)"),
        # Skip tables with no seen keys: they are monitored from another state folder.
        insert_not_seen=F.expr(
            "if(max(seen) > 0, count_if(inserted > 0 AND seen = 0), 0)"
        ),
    )


def _check_heartbeats(heartbeats: DataFrame, watermarks: DataFrame) -> DataFrame:
    has_count_mismatch = F.expr("cdc_i_count + cdc_u_count + cdc_d_count != row_count")
    mismatch_counts_df = heartbeats.groupBy(
        "target_table", F.col("source_ts_column").alias("watermark_column")
    ).agg(F.count_if(has_count_mismatch).alias("miscounted"))
    latest_watermarks_df = watermarks.groupBy(*WATERMARK_KEY).agg(
        F.max("last_seen_at").alias("mark")
    )
    return _aggregate_violations(
        mismatch_counts_df.join(latest_watermarks_df, WATERMARK_KEY, "left"),
        flag_counts_off=F.sum("miscounted"),
        mark_missing=F.count_if(F.isnull("mark")),
    )


def _check_abandoned_runs(runs: DataFrame) -> DataFrame:
    latest_starts_df = runs.groupBy(*TASK_KEY).agg(
        F.max("started_at").alias("last_started_at")
    )
    return _aggregate_violations(
        salted_join(
            runs.where(F.col("status") == RUNNING),
            latest_starts_df,
            TASK_KEY,
            "started_at",
        ),
        run_abandoned=F.count_if(F.col("started_at") < F.col("last_started_at")),
    )
