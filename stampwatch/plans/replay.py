"""Replay any number of captures (full snapshots) of a table as polls, in a single pass."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.times import shift_timestamp, timestamp_ntz_literal
from stampwatch.model import (
    CHANGE_LOG,
    DELETE,
    EVENT_KEY,
    HEARTBEAT_LOG,
    INITIAL_WATERMARK,
    PK_SNAPSHOT,
    POLL_TASK,
    ROW_KEY,
    SEEN_PKS,
    SWEEP_TASK,
    WATERMARK_STATE,
)
from stampwatch.operators import detection
from stampwatch.operators.captures import CAPTURED_AT
from stampwatch.operators.heartbeats import (
    collect_watermarks,
    compute_heartbeats,
    is_missed_window,
)
from stampwatch.operators.joins import lookup_join
from stampwatch.plans.poll import (
    DetectedChanges,
    find_changes,
    store_detected_changes,
    store_watermarks,
)
from stampwatch.plans.runs import WriteStep, as_tasks, run_to_completion, record_runs
from stampwatch.plans.seed import seed_from_rows
from stampwatch.plans.sweep import replace_key_snapshot
from stampwatch.session import run_concurrently
from stampwatch.sources.scan import scan_source
from stampwatch.sources.watch_list import TableSpec
from stampwatch.state.folders import PersistFn, scratch_space
from stampwatch.state.store import POLLER, REPLAYS, SWEEPER, StateStore

SWEEP_EVERY_MINUTES = 5


class CaptureOrderError(ValueError):
    """A capture is out of order: the state has already advanced past its capture time."""


def replay_captures(
    captures: DataFrame,
    spec: TableSpec,
    state: StateStore,
    polls: DataFrame | None = None,
) -> None:
    """Update the state as if each capture had been polled at its `captured_at`.

    If the table has no watermark yet, the earliest capture only seeds it. If sweeps are enabled,
    each capture taken in a minute divisible by five is also swept. Captures completed by an
    earlier replay are skipped, so a replay can be rerun or resumed, and live polling can take over
    from it. Pass `polls` to list the captures explicitly if some may be empty.

    Raises:
        CaptureOrderError: before any write, if the table was seeded, polled or swept later than a
            capture that has not been polled. Replay such captures into a separate state store.
    """
    run_to_completion(replay_steps(captures, spec, state, polls))


def replay_steps(
    captures: DataFrame,
    spec: TableSpec,
    state: StateStore,
    polls: DataFrame | None = None,
) -> Iterator[WriteStep]:
    """Run `replay_captures` as a generator that yields after each write.

    Polls depend on each other only through their watermarks, which derive from the heartbeats
    alone, and through which poll first observes a change. The number of Spark jobs is therefore
    independent of the number of captures.
    """
    rows = scan_source(captures, spec, CAPTURED_AT)
    with state.turn(POLLER, SWEEPER) as state, scratch_space(state.spark) as persist:
        checkpoint = _ReplayCheckpoint(state, spec)
        observed_at = F.col("observed_at")
        heartbeats, watermarks = run_concurrently(
            lambda: persist(compute_heartbeats(rows, [spec], polls)),
            lambda: collect_watermarks(state.read(WATERMARK_STATE), [spec]),
        )
        if spec.name not in watermarks and (
            baseline := heartbeats.agg(F.min(observed_at)).first()[0]
        ):
            checkpoint.note(baseline=baseline, until=baseline)
            seed_from_rows(_filter_capture(rows, baseline), [spec], state, baseline)
        is_pending = observed_at > timestamp_ntz_literal(
            checkpoint.get("until") or datetime.min
        )
        earliest, first_pending, latest = heartbeats.agg(
            F.min(observed_at),
            F.min(F.when(is_pending, observed_at)),
            F.max(observed_at),
        ).first()
        if spec.name in watermarks and earliest != first_pending:
            _validate_skipped_captures(
                heartbeats.where(~is_pending), earliest, checkpoint, spec, state
            )
        if first_pending is None:
            return
        _validate_no_later_state(heartbeats, first_pending, spec, state)
        # An interrupted attempt may have advanced the watermark, so a retry uses the checkpointed one.
        if checkpoint.get("first") != first_pending:
            checkpoint.note(
                first=first_pending, mark=watermarks.get(spec.name, INITIAL_WATERMARK)
            )
        schedule = persist(
            _build_schedule(heartbeats.where(is_pending), spec, checkpoint.get("mark"))
        )
        yield from _run_schedule(schedule, rows, spec, state, persist)
        checkpoint.note(until=latest)


class _ReplayCheckpoint:
    """Timestamps that track one table's replay progress. No other job uses them.

    `baseline` is the capture that seeded the table, and all captures through `until` are complete.
    `first` and `mark` are the capture and the watermark that the latest attempt started from.
    """

    def __init__(self, state: StateStore, spec: TableSpec):
        self._state = state
        self._versions = state.table_versions(REPLAYS, spec)
        self._notes = self._versions.notes(self._versions.latest())

    def get(self, name: str) -> datetime | None:
        return (
            datetime.fromisoformat(value) if (value := self._notes.get(name)) else None
        )

    def note(self, **timestamps: datetime | None) -> None:
        self._notes |= {name: ts and ts.isoformat() for name, ts in timestamps.items()}
        self._state.commit(self._versions, self._versions.draft(), **self._notes)


def _validate_skipped_captures(
    skipped: DataFrame,
    since: datetime,
    checkpoint: _ReplayCheckpoint,
    spec: TableSpec,
    state: StateStore,
) -> None:
    is_baseline = F.col("observed_at").eqNullSafe(
        timestamp_ntz_literal(checkpoint.get("baseline"))
    )
    logged_heartbeats = state.read(HEARTBEAT_LOG, since, of=[spec])
    if (
        missed := skipped.where(~is_baseline)
        .join(logged_heartbeats, "observed_at", "left_anti")
        .first()
    ):
        raise CaptureOrderError(
            f"{spec.name}: the capture of {missed.observed_at} comes after later ones were polled"
        )


def _validate_no_later_state(
    heartbeats: DataFrame, first_pending: datetime, spec: TableSpec, state: StateStore
) -> None:
    """Check that all state at or after `first_pending` belongs to the captures being replayed."""
    stored_timestamps = union_by_name(
        state.read(table, first_pending, of=[spec]).select(
            F.col(table.time_column).alias("observed_at")
        )
        for table in (HEARTBEAT_LOG, SEEN_PKS, PK_SNAPSHOT)
    )
    if (
        conflict := stored_timestamps.distinct()
        .join(heartbeats, "observed_at", "left_anti")
        .first()
    ):
        raise CaptureOrderError(
            f"{spec.name} was seeded, polled or swept at {conflict.observed_at},"
            f" after its capture of {first_pending}"
        )


def _filter_capture(rows: DataFrame, captured_at: datetime) -> DataFrame:
    return rows.where(F.col("observed_at") == timestamp_ntz_literal(captured_at))


def _build_schedule(
    heartbeats: DataFrame, spec: TableSpec, start_watermark: datetime | None
) -> DataFrame:
    """Add the watermark, insert window and sweep timing to each capture's heartbeat."""
    # These windows process only one row per capture.
    preceding_rows = Window.partitionBy("target_table").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_captures = preceding_rows.orderBy("observed_at")
    later_captures = preceding_rows.orderBy(F.desc("observed_at"))
    previous_max_ts = F.last("max_source_ts", ignorenulls=True).over(earlier_captures)
    with_watermark = heartbeats.withColumn(
        "mark", F.coalesce(previous_max_ts, timestamp_ntz_literal(start_watermark))
    )
    anchor_column = "observed_at" if spec.is_fact else "mark"
    is_swept = F.lit(spec.sweep) & (F.minute("observed_at") % SWEEP_EVERY_MINUTES == 0)
    return with_watermark.withColumns(
        {
            "possible_missed_window": is_missed_window("max_source_ts", "mark"),
            "window_start": F.coalesce(
                shift_timestamp(anchor_column, -spec.reach),
                timestamp_ntz_literal(INITIAL_WATERMARK),
            ),
            "swept": is_swept,
            "next_sweep": F.min(F.when(is_swept, F.col("observed_at"))).over(
                later_captures
            ),
        }
    )


def _run_schedule(
    schedule: DataFrame,
    rows: DataFrame,
    spec: TableSpec,
    state: StateStore,
    persist: PersistFn,
) -> Iterator[WriteStep]:
    sweep_time = F.when(F.col("swept"), F.col("observed_at"))
    poll_count, first_poll, first_sweep, last_sweep = schedule.agg(
        F.count("*"), F.min("observed_at"), F.min(sweep_time), F.max(sweep_time)
    ).first()
    timing = schedule.select("observed_at", "window_start", "swept", "next_sweep")
    polled_rows = lookup_join(
        rows, timing, ["observed_at"], spread_by="row_pk", size=poll_count
    )
    tasks = [
        as_tasks(schedule, POLL_TASK),
        as_tasks(schedule.where("swept"), SWEEP_TASK),
    ]

    def find_deletes():
        return (
            persist(_detect_sweep_deletes(polled_rows, spec, state, first_sweep))
            if first_sweep
            else None
        )

    with record_runs(state, union_by_name(tasks)) as results:
        yield WriteStep.RUNS_OPENED
        changes, deletes = run_concurrently(
            lambda: _detect_poll_changes(polled_rows, spec, state, persist),
            find_deletes,
        )
        if first_sweep:
            changes = replace(
                changes, events=_drop_already_logged_deletes(deletes, changes.events)
            )
        yield from store_detected_changes(schedule, changes, state, first_poll, results)
        if first_sweep:
            state.append(CHANGE_LOG, deletes)
            results.events.append(deletes)
            yield WriteStep.SILENT_DELETES
            replace_key_snapshot(
                _filter_capture(rows, last_sweep), [spec], state, last_sweep
            )
            yield WriteStep.SNAPSHOT
        yield from store_watermarks(schedule, state)


def _detect_poll_changes(
    polled_rows: DataFrame, spec: TableSpec, state: StateStore, persist: PersistFn
) -> DetectedChanges:
    """Detect the changes of all polls. Captures mostly overlap, so rows are deduplicated first."""
    in_window = F.col("source_ts") > F.col("window_start")
    is_flagged = F.col("cdc_status").isin(list(spec.logged_flags))
    rows = persist(
        detection.drop_null_keys(polled_rows.where(in_window | is_flagged))
        .groupBy(*ROW_KEY, "source_ts", "cdc_status")
        .agg(
            F.min("observed_at").alias("observed_at"),
            F.min(F.when(in_window, F.col("observed_at"))).alias("in_window_at"),
        )
    )
    window = rows.where(F.isnotnull("in_window_at")).withColumn(
        "observed_at", rows.in_window_at
    )
    return find_changes(rows, window, [spec], state.read, persist)


def _detect_sweep_deletes(
    polled_rows: DataFrame, spec: TableSpec, state: StateStore, first_sweep: datetime
) -> DataFrame:
    """Detect the deletes of all sweeps by comparing each sweep's keys with the previous sweep's."""
    swept_rows = polled_rows.where("swept")
    # A later snapshot comes from an interrupted replay of these captures, which logged its deletes.
    is_earlier = F.col("snapshot_at") < timestamp_ntz_literal(first_sweep)
    snapshot = state.read(PK_SNAPSHOT, of=[spec]).where(is_earlier)
    expected_keys = [
        detection.with_observed_at(
            detection.select_stored_keys(snapshot, [spec]), first_sweep
        ),
        swept_rows.select(*ROW_KEY, F.col("next_sweep").alias("observed_at")).dropna(),
    ]
    missing_keys = detection.compare_key_sets(
        union_by_name(expected_keys), swept_rows
    ).where(~F.col("present"))
    logged_deletes = state.read(CHANGE_LOG, of=[spec], change_types=[DELETE])
    return detection.detect_silent_deletes(missing_keys, logged_deletes, [spec])


def _drop_already_logged_deletes(deletes: DataFrame, events: DataFrame) -> DataFrame:
    """Drop flagged deletes with a null timestamp if an earlier sweep logged the same event key."""
    event_key = F.struct(*EVENT_KEY)
    logged_deletes = deletes.select(
        event_key.alias("logged"), F.col("observed_at").alias("logged_at")
    )
    is_already_logged = (event_key == F.col("logged")) & (
        F.col("logged_at") < F.col("observed_at")
    )
    return events.join(logged_deletes, is_already_logged, "left_anti")
