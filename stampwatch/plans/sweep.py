"""Sweep job: detect silent deletes, i.e. rows removed from a table without a delete flag."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame

from stampwatch.frames import union_by_name
from stampwatch.model import CHANGE_LOG, DELETE, PK_SNAPSHOT, SWEEP_TASK
from stampwatch.operators.detection import (
    compare_key_sets,
    detect_silent_deletes,
    distinct_keys,
    with_observed_at,
    select_stored_keys,
)
from stampwatch.operators.heartbeats import build_poll_schedule
from stampwatch.plans.runs import WriteStep, as_tasks, run_to_completion, record_runs
from stampwatch.session import parallel_map
from stampwatch.sources.scan import read_source, scan_source
from stampwatch.sources.watch_list import WatchList, is_watched
from stampwatch.state.folders import scratch_space
from stampwatch.state.store import SNAPSHOTS, SWEEPER, StateStore

_PRESENT = "present=true"
_ABSENT = "present=false"


def snapshot_sweep(specs: WatchList, state: StateStore, as_of: datetime) -> None:
    """Log keys deleted from the swept tables since their last snapshot, then refresh the snapshots.

    An unreadable table gets an ERROR run and keeps its snapshot; the other tables are unaffected.
    A sweep can run concurrently with polls, but waits for any other sweep to finish.
    """
    run_to_completion(sweep_steps(specs, state, as_of))


def sweep_steps(
    specs: WatchList, state: StateStore, as_of: datetime
) -> Iterator[WriteStep]:
    """Run `snapshot_sweep` step by step, yielding after each write.

    One read and one shuffle per table partition its keys into present and absent. The present keys
    form the draft of the new snapshot. The draft is committed only after the deletes are logged,
    so a restart compares against the old snapshot again and no deletes are lost.
    """
    spark = state.spark
    swept_specs = [spec for spec in specs if spec.sweep]
    tasks = as_tasks(build_poll_schedule(spark, swept_specs, as_of), SWEEP_TASK)
    with (
        state.turn(SWEEPER) as state,
        scratch_space(spark) as materialize,
        record_runs(state, tasks) as results,
    ):
        yield WriteStep.RUNS_OPENED

        def write_snapshot_draft(spec):
            rows = with_observed_at(scan_source(read_source(spark, spec), spec), as_of)
            snapshot_keys = with_observed_at(
                select_stored_keys(state.read(PK_SNAPSHOT, of=[spec]), [spec]), as_of
            )
            draft = state.table_versions(SNAPSHOTS, spec).draft()
            draft.append(
                _to_snapshot_rows(compare_key_sets(snapshot_keys, rows)),
                partition_by=["present"],
            )
            (draft / _PRESENT).create()
            (draft / _ABSENT).create()
            return draft

        drafts = results.attempt(write_snapshot_draft, swept_specs)
        if not drafts:
            return
        yield WriteStep.SNAPSHOT_DRAFTED

        readable_specs = list(drafts)
        absent_df = union_by_name(
            (draft / _ABSENT).read(PK_SNAPSHOT.schema) for draft in drafts.values()
        )
        deleted_keys = with_observed_at(
            select_stored_keys(absent_df, readable_specs), as_of
        )
        logged_deletes = state.read(
            CHANGE_LOG, of=readable_specs, change_types=[DELETE]
        )
        events = materialize(
            detect_silent_deletes(deleted_keys, logged_deletes, readable_specs)
        )
        state.append(CHANGE_LOG, events)
        results.events.append(events)
        yield WriteStep.SILENT_DELETES

        for spec, draft in drafts.items():
            state.commit_snapshot(spec, draft, _PRESENT)
        yield WriteStep.SNAPSHOT


def replace_key_snapshot(
    rows: DataFrame, specs: WatchList, state: StateStore, as_of: datetime
) -> None:
    """Replace the snapshots of the tables in `specs` with the keys of the scanned rows.

    Snapshots of other tables are left unchanged.
    """

    def replace_snapshot(spec):
        keys = _to_snapshot_rows(
            with_observed_at(distinct_keys(rows.where(is_watched([spec]))), as_of)
        )
        draft = state.table_versions(SNAPSHOTS, spec).draft()
        (draft / _PRESENT).append(keys)
        state.commit_snapshot(spec, draft, _PRESENT)

    parallel_map(replace_snapshot, specs)


def _to_snapshot_rows(keys: DataFrame) -> DataFrame:
    return keys.withColumnsRenamed({"row_pk": "pk_value", "observed_at": "snapshot_at"})
