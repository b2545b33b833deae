"""Streaming reports and alerts over the heartbeat and run logs.

Ticks and alerts are order-dependent. Their micro-batches must arrive in time order and must not
split rows that share a timestamp, though rows within a batch may be unordered. A batch that
violates this fails the job before anything is written. Each batch is unioned with one state row per
table that summarizes earlier batches, then passed through the same operators as a full log.
`applyInPandasWithState` is avoided because it would send a table's entire batch to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampwatch.frames import union_by_name
from stampwatch.model import COUNT, ERROR, FLAG, OK, TEXT, TIME, build_schema
from stampwatch.operators.cadence import cdc_cycles, cdc_ticks
from stampwatch.operators.freshness import current_freshness
from stampwatch.operators.heartbeats import HEARTBEAT_ORDER, is_missed_window
from stampwatch.operators.runs import RUN_ORDER, TASK_KEY
from stampwatch.operators.sequences import (
    preceding_max,
    preceding_sum,
    last_row_per_group,
    with_window_aggregates,
)
from stampwatch.session import run_concurrently
from stampwatch.state.folders import scratch_space
from stampwatch.streaming.output import Part, StreamOutput

ALERT_ERROR_THRESHOLD = 3

FRESHNESS = Part(
    "freshness",
    build_schema(
        target_table=TEXT,
        source_ts_column=TEXT,
        max_source_ts=TIME,
        observed_at=TIME,
        staleness_sec=COUNT,
        row_count=COUNT,
        cdc_i_count=COUNT,
        cdc_u_count=COUNT,
        cdc_d_count=COUNT,
    ),
)
TICKS = Part(
    "ticks",
    build_schema(
        heartbeat_id=TEXT,
        target_table=TEXT,
        tick_observed_at=TIME,
        tick_max_source_ts=TIME,
        interval_sec=COUNT,
        cycle_sec=COUNT,
        possible_missed_window=FLAG,
    ),
)
ALERTS = Part(
    "alerts",
    build_schema(
        run_id=TEXT,
        target_table=TEXT,
        task_kind=TEXT,
        started_at=TIME,
        alert=TEXT,
        error_count=COUNT,
    ),
)

_LAST_HEARTBEATS = Part(
    "last_heartbeats",
    build_schema(target_table=TEXT, observed_at=TIME, max_source_ts=TIME),
)
_LAST_TICKS = Part("last_ticks", build_schema(target_table=TEXT, tick_observed_at=TIME))
_LAST_RUNS = Part(
    "last_runs", build_schema(target_table=TEXT, task_kind=TEXT, started_at=TIME)
)
_OPEN_ERROR_STREAKS = Part(
    "open_streaks",
    build_schema(target_table=TEXT, task_kind=TEXT, started_at=TIME, errors=COUNT),
)


def stream_freshness(heartbeats: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Upsert each table's latest heartbeat into `FRESHNESS`, regardless of arrival order."""

    def upsert(updates_df, batch_folder):
        combined_df = union_by_name(
            [output.latest(FRESHNESS), updates_df.withColumn("changed", F.lit(True))]
        )
        FRESHNESS.store(
            batch_folder, last_row_per_group(combined_df, ["target_table"], ["changed"])
        )

    return output.start(current_freshness(heartbeats), upsert, mode="update")


def stream_ticks(heartbeats: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append each refresh to `TICKS`, with its interval, cycle and missed-window flag."""
    # State rows from earlier batches have a null heartbeat_id.
    is_new = F.isnotnull("heartbeat_id")
    missed_window = is_missed_window("tick_max_source_ts", "prev_max_source_ts")

    def write_batch(batch_df, batch_folder):
        combined_df = _union_with_state(
            output.latest(_LAST_HEARTBEATS), batch_df, ["target_table"], "observed_at"
        )
        last_ticks_df = output.latest(_LAST_TICKS)
        cycles_df = cdc_cycles(
            union_by_name([last_ticks_df, cdc_ticks(combined_df).where(is_new)])
        ).where(is_new)
        last_heartbeats_df = last_row_per_group(
            combined_df, ["target_table"], HEARTBEAT_ORDER
        )
        ticks_df, _ = run_concurrently(
            lambda: TICKS.store(
                batch_folder,
                cycles_df.withColumn("possible_missed_window", missed_window),
            ),
            lambda: _LAST_HEARTBEATS.store(batch_folder, last_heartbeats_df),
        )
        by_table = union_by_name([last_ticks_df, ticks_df]).groupBy("target_table")
        _LAST_TICKS.store(
            batch_folder,
            by_table.agg(F.max("tick_observed_at").alias("tick_observed_at")),
        )

    input_df = heartbeats.select("target_table", "max_source_ts", *HEARTBEAT_ORDER)
    return output.start(input_df, write_batch, [TICKS])


def stream_error_alerts(
    runs: DataFrame, output: StreamOutput, after_errors: int = ALERT_ERROR_THRESHOLD
) -> StreamingQuery:
    """Append to `ALERTS` when a task fails `after_errors` times in a row, and when it recovers.

    Runs with a status other than OK or ERROR indicate neither outcome and are ignored.
    """
    is_failed = F.col("errors") > 0
    streak = F.col("streak")
    is_raised = is_failed & (streak == after_errors)
    is_cleared = ~is_failed & (streak >= after_errors)
    alert = F.when(is_raised, "raised").when(is_cleared, "cleared")

    def write_batch(batch_df, batch_folder):
        run_times_df = _union_with_state(
            output.latest(_LAST_RUNS), batch_df, TASK_KEY, "started_at"
        )
        with scratch_space(batch_folder.spark) as materialize:
            streaks_df = materialize(
                _with_error_streaks(
                    union_by_name([output.latest(_OPEN_ERROR_STREAKS), batch_df])
                )
            )
            alerts_df = streaks_df.withColumns({"alert": alert, "error_count": streak})
            open_streaks_df = last_row_per_group(streaks_df, TASK_KEY, RUN_ORDER).where(
                is_failed
            )
            run_concurrently(
                lambda: ALERTS.store(
                    batch_folder, alerts_df.dropna(subset=["alert", "run_id"])
                ),
                lambda: _OPEN_ERROR_STREAKS.store(
                    batch_folder, open_streaks_df.withColumn("errors", streak)
                ),
                lambda: _LAST_RUNS.store(
                    batch_folder,
                    last_row_per_group(run_times_df, TASK_KEY, ["started_at"]),
                ),
            )

    completed_df = runs.where(F.col("status").isin(OK, ERROR))
    errors = (F.col("status") == ERROR).cast("long").alias("errors")
    return output.start(
        completed_df.select(*TASK_KEY, *RUN_ORDER, errors), write_batch, [ALERTS]
    )


def _union_with_state(
    state_df: DataFrame, batch_df: DataFrame, keys: list[str], time_col: str
) -> DataFrame:
    """Union the state and the batch, raising unless each batch row is later than its key's state."""
    min_times_df = batch_df.groupBy(*keys).agg(F.min(time_col).alias("first"))
    if (
        late_row := min_times_df.join(state_df, keys)
        .where(F.col("first") <= F.col(time_col))
        .first()
    ):
        raise ValueError(
            f"out of order: {late_row.target_table} has a row of {late_row.first} after one of {late_row[time_col]}"
        )
    return union_by_name([state_df, batch_df])


def _with_error_streaks(runs: DataFrame) -> DataFrame:
    """Return the runs in or directly after an error streak, with its running count as `streak`."""
    errors = F.col("errors")
    cumulative_errors = F.col("so_far")
    cumulative_df = with_window_aggregates(
        runs,
        TASK_KEY,
        RUN_ORDER,
        so_far=preceding_sum(errors),
        last_failure=preceding_max(F.when(errors > 0, F.col("started_at"))),
        last_success=preceding_max(F.when(errors == 0, F.col("started_at"))),
    )
    may_end_streak = F.expr("last_failure = greatest(last_failure, last_success)")
    streak_runs_df = cumulative_df.where((errors > 0) | may_end_streak).withColumn(
        "so_far", F.coalesce(cumulative_errors, F.lit(0)) + errors
    )
    errors_at_last_recovery = preceding_max(F.when(errors == 0, cumulative_errors))
    with_baseline_df = with_window_aggregates(
        streak_runs_df, TASK_KEY, RUN_ORDER, forgiven=errors_at_last_recovery
    )
    streak = cumulative_errors - F.coalesce("forgiven", F.lit(0))
    return with_baseline_df.select(
        *TASK_KEY, *RUN_ORDER, "errors", streak.alias("streak")
    )
