"""The poll job: record a heartbeat and all flagged or new rows for each watched table."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.times import timestamp_ntz_literal
from stampwatch.model import (
    CHANGE_LOG,
    DELETE,
    HEARTBEAT_LOG,
    INSERT,
    POLL_TASK,
    ROW_KEY,
    SEEN_PKS,
    UPDATE,
    WATERMARK_STATE,
)
from stampwatch.operators import detection
from stampwatch.operators.heartbeats import (
    advance_watermarks,
    collect_watermarks,
    compute_heartbeats,
    is_missed_window,
    build_poll_schedule,
)
from stampwatch.operators.joins import prefilter_history
from stampwatch.plans.runs import (
    RunResults,
    WriteStep,
    as_tasks,
    run_to_completion,
    record_runs,
)
from stampwatch.session import run_concurrently
from stampwatch.sources.scan import read_source, scan_source
from stampwatch.sources.watch_list import WatchList, value_for_table
from stampwatch.state.folders import PersistFn, scratch_space
from stampwatch.state.store import POLLER, TableReader, StateStore


@dataclass(frozen=True)
class DetectedChanges:
    """Changes detected by polls, fully materialized before the state they depend on is modified.

    Attributes:
        new_keys: keys to add to the seen keys, including those whose insert was already logged
            by an interrupted poll.
        events: events that are not yet in the change log.
    """

    new_keys: DataFrame
    events: DataFrame


def poll_cycle(specs: WatchList, state: StateStore, as_of: datetime) -> None:
    """Poll the watched tables and store their heartbeats, changes, new keys, watermarks and runs.

    An unreadable table only gets an ERROR run and does not affect the others. If another poll is
    running on any machine, this one blocks until it finishes.
    """
    run_to_completion(poll_steps(specs, state, as_of))


def poll_steps(
    specs: WatchList, state: StateStore, as_of: datetime
) -> Iterator[WriteStep]:
    """Run `poll_cycle` as a generator that yields after each write.

    Events are written first, then seen keys, then watermarks. Each write narrows what the next
    poll considers, so after an interruption it detects exactly what was left unwritten.
    """
    spark = state.spark
    tasks = as_tasks(build_poll_schedule(spark, specs, as_of), POLL_TASK)
    with (
        state.turn(POLLER) as state,
        scratch_space(spark) as persist,
        record_runs(state, tasks) as results,
    ):
        yield WriteStep.RUNS_OPENED
        watermarks = collect_watermarks(state.read(WATERMARK_STATE), specs)

        def scan_and_persist(spec):
            return persist(
                preaggregate_source_rows(
                    scan_source(read_source(spark, spec), spec),
                    [spec],
                    watermarks,
                    as_of,
                )
            )

        rows_by_spec = results.attempt(scan_and_persist, specs)
        if not rows_by_spec:
            return
        readable_specs = list(rows_by_spec)
        rows = detection.with_observed_at(union_by_name(rows_by_spec.values()), as_of)
        watermark = value_for_table(
            {
                spec.name: timestamp_ntz_literal(watermarks.get(spec.name))
                for spec in readable_specs
            }
        )
        lazy_heartbeats = compute_heartbeats(
            rows, readable_specs, build_poll_schedule(spark, readable_specs, as_of)
        ).withColumn(
            "possible_missed_window", is_missed_window("max_source_ts", watermark)
        )
        window = detection.filter_insert_window(rows, readable_specs, watermarks, as_of)
        heartbeats, changes = run_concurrently(
            lambda: persist(lazy_heartbeats),
            lambda: find_changes(rows, window, readable_specs, state.read, persist),
        )
        yield from store_detected_changes(heartbeats, changes, state, as_of, results)
        yield from store_watermarks(heartbeats, state)


def preaggregate_source_rows(
    rows: DataFrame, specs: WatchList, watermarks: detection.Watermarks, as_of: datetime
) -> DataFrame:
    """Keep rows that can produce an event and aggregate the rest into one null-key row per flag.

    Heartbeats, events and watermarks all derive from this result. Each source is thus read once,
    and a concurrent load cannot advance the watermark past rows that change detection never saw.
    """
    in_window = F.col("source_ts") > detection.insert_window_start(
        specs, watermarks, as_of
    )
    is_candidate = F.isnotnull("row_pk") & (
        in_window | detection.has_flag(detection.logged_flags(specs))
    )
    return (
        rows.groupBy(
            "target_table",
            F.when(is_candidate, F.col("row_pk")).alias("row_pk"),
            F.when(is_candidate, F.col("source_ts")).alias("_stamp"),
            "cdc_status",
        )
        .agg(F.max("source_ts").alias("source_ts"), F.count("*").alias("weight"))
        .drop("_stamp")
    )


def find_changes(
    rows: DataFrame,
    window: DataFrame,
    specs: WatchList,
    read: TableReader,
    persist: PersistFn,
) -> DetectedChanges:
    """Detect inserts and flagged changes. `window` is the subset of `rows` in the insert window."""

    def find_inserts():
        unseen = persist(unseen_keys(window, specs, read))
        return unseen, persist(unlogged_inserts(unseen, specs, read))

    (unseen, inserts), flagged = run_concurrently(
        find_inserts, lambda: persist(flagged_changes(rows, specs, read))
    )
    return DetectedChanges(
        detection.inserts_to_seen_keys(unseen), union_by_name([inserts, flagged])
    )


def unseen_keys(window: DataFrame, specs: WatchList, read: TableReader) -> DataFrame:
    """Return an insert for each unseen key in the persisted `window` rows.

    Reads only the seen keys of the given tables.
    """
    seen_keys = detection.select_stored_keys(read(SEEN_PKS, of=specs), specs)
    return detection.detect_inserts(
        window, prefilter_history(seen_keys, window, ROW_KEY), specs
    )


def unlogged_inserts(
    unseen: DataFrame, specs: WatchList, read: TableReader
) -> DataFrame:
    """Return the persisted `unseen` inserts that are not yet in the change log.

    An interrupted poll may have logged inserts without storing their keys. A window can hold a
    full day of keys, but few are unseen, so the log is filtered by those keys during the scan and
    is skipped for tables that have none.
    """
    inserts = read(CHANGE_LOG, of=specs, change_types=[INSERT]).select(*ROW_KEY)
    logged_keys = prefilter_history(inserts, unseen, ROW_KEY).distinct()
    return unseen.join(logged_keys, ROW_KEY, "left_anti").select(unseen.columns)


def flagged_changes(rows: DataFrame, specs: WatchList, read: TableReader) -> DataFrame:
    """The unlogged flags of stored rows. It reads only the status tables' updates and deletes."""
    flags = detection.logged_flags(specs)
    logged_changes = read(CHANGE_LOG, of=flags[UPDATE], change_types=[UPDATE, DELETE])
    # Prefilter by timestamp: the many flagged rows share only a few, and rebuilds retire older ones.
    join_keys = ["target_table", "source_lastupdateddate"]
    timestamps = (
        detection.filter_flagged_rows(rows, flags)
        .select("target_table", "source_ts")
        .distinct()
    )
    relevant_changes = prefilter_history(
        logged_changes, timestamps.toDF(*join_keys), join_keys
    )
    return detection.detect_flagged_changes(rows, relevant_changes, flags)


def store_detected_changes(
    heartbeats: DataFrame,
    changes: DetectedChanges,
    state: StateStore,
    since: datetime,
    results: RunResults,
) -> Iterator[WriteStep]:
    """Append the heartbeats, events and keys of polls made at or after `since`."""
    existing_heartbeats = state.read(HEARTBEAT_LOG, since, inherited=False)
    run_concurrently(
        lambda: state.append(
            HEARTBEAT_LOG,
            heartbeats.join(existing_heartbeats, "heartbeat_id", "left_anti"),
        ),
        lambda: state.append(CHANGE_LOG, changes.events),
    )
    results.heartbeats = heartbeats
    results.events.append(changes.events)
    yield WriteStep.EVENTS
    state.append(SEEN_PKS, changes.new_keys)
    yield WriteStep.SEEN_KEYS


def store_watermarks(heartbeats: DataFrame, state: StateStore) -> Iterator[WriteStep]:
    """Set each table's watermark to the most recent non-null `max_source_ts` in its heartbeats."""
    timestamped_heartbeats = heartbeats.where(F.isnotnull("max_source_ts"))
    state.replace(
        WATERMARK_STATE,
        lambda watermarks: advance_watermarks(watermarks, timestamped_heartbeats),
    )
    yield WriteStep.MARKS
