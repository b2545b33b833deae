"""Run logging for jobs, and the write steps after which a job can be safely restarted."""

import logging
import time
import uuid
from collections.abc import Callable, Generator, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.keys import stable_id
from stampwatch.model import ERROR, OK, POLL_TASK, RUN_LOG, RUNNING, SWEEP_TASK
from stampwatch.operators.detection import is_silent_delete
from stampwatch.session import Result, try_parallel_map, get_error_message
from stampwatch.sources.watch_list import TableSpec, WatchList, value_for_table
from stampwatch.state.store import StateStore

log = logging.getLogger(__name__)

MAX_ERROR_CHARS = 500


class WriteStep(StrEnum):
    """A completed write in a job. The job can be stopped and restarted after any of these."""

    RUNS_OPENED = "runs opened"
    EVENTS = "heartbeats and events stored"
    SEEN_KEYS = "seen keys stored"
    SNAPSHOT_DRAFTED = "snapshot drafted"
    SILENT_DELETES = "silent deletes stored"
    SNAPSHOT = "snapshot replaced"
    MARKS = "marks stored"


def run_to_completion(steps: Iterator[WriteStep]) -> None:
    """Run all steps of a job, logging each one."""
    for step in steps:
        log.info(step)


def stop_after(last_step: WriteStep, steps: Generator[WriteStep]) -> None:
    """Abort a job after `last_step`, simulating a crash in order to test recovery."""
    with closing(steps):
        for step in steps:
            if step is last_step:
                return


@dataclass
class RunResults:
    """Results collected during a job and used to close its runs.

    Attributes:
        events: the events appended to the change log.
        heartbeats: the job's heartbeats, including `possible_missed_window`.
        errors: the error message for each table that could not be read.
        seconds: the time spent processing each source table.
    """

    events: list[DataFrame] = field(default_factory=list)
    heartbeats: DataFrame | None = None
    errors: dict[TableSpec, str] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)

    def attempt(
        self, func: Callable[[TableSpec], Result], specs: WatchList
    ) -> dict[TableSpec, Result]:
        """Apply `func` to all sources in parallel and return the successful results.

        Each source's duration and error, if any, are recorded.
        """

        def run_timed(spec):
            start_time = time.monotonic()
            try:
                return func(spec)
            finally:
                self.seconds[spec.name] = time.monotonic() - start_time

        results, self.errors = try_parallel_map(run_timed, specs)
        return results


def as_tasks(polls: DataFrame, task_kind: str) -> DataFrame:
    """Convert rows with `target_table` and `observed_at` into tasks for `record_runs`."""
    return polls.select(
        "target_table", "observed_at", F.lit(task_kind).alias("task_kind")
    )


@contextmanager
def record_runs(state: StateStore, tasks: DataFrame) -> Iterator[RunResults]:
    """Open one RUNNING run per task, and close those runs when the block exits.

    An exception closes them as failed. A killed process leaves them RUNNING; a restart opens new
    runs, whose ids sort later. A run's duration is the time `attempt` spent on its source table.
    """
    task_hash = stable_id(
        F.lit(uuid.uuid4().hex), "target_table", "task_kind", "observed_at"
    )
    run_id = F.concat(F.lit(f"{time.time_ns():016x}-"), F.substring(task_hash, 1, 19))

    def append_runs(runs):
        runs_with_ids = runs.withColumns(
            {"run_id": run_id, "started_at": F.col("observed_at")}
        )
        state.append(RUN_LOG, runs_with_ids)

    def close_runs(error_msg):
        seconds = value_for_table(
            {name: F.lit(elapsed) for name, elapsed in results.seconds.items()}
        )
        runtime = F.make_dt_interval(secs=F.coalesce(seconds, F.lit(0.0)))
        closed_runs = _aggregate_run_outcomes(tasks, results, error_msg)
        append_runs(
            closed_runs.withColumn("finished_at", F.col("observed_at") + runtime)
        )

    initial_values = {
        "status": RUNNING,
        "finished_at": None,
        "error_msg": None,
        "rows_inserted_to_changelog": 0,
        "possible_missed_window": False,
    }
    append_runs(
        tasks.withColumns(
            {name: F.lit(value) for name, value in initial_values.items()}
        )
    )
    results = RunResults()
    try:
        yield results
    except Exception as error:
        close_runs(F.lit(get_error_message(error)[:MAX_ERROR_CHARS]))
        raise
    errors = {
        spec.name: F.lit(msg[:MAX_ERROR_CHARS]) for spec, msg in results.errors.items()
    }
    close_runs(value_for_table(errors))


def _aggregate_run_outcomes(
    tasks: DataFrame, results: RunResults, error_msg: Column
) -> DataFrame:
    event_task_kind = F.when(is_silent_delete(), SWEEP_TASK).otherwise(POLL_TASK)
    dfs = [
        tasks.withColumns(
            {"is_event": F.lit(False), "possible_missed_window": F.lit(False)}
        )
    ]
    for events in results.events:
        dfs.append(
            events.withColumns({"task_kind": event_task_kind, "is_event": F.lit(True)})
        )
    if results.heartbeats is not None:
        dfs.append(results.heartbeats.withColumn("task_kind", F.lit(POLL_TASK)))
    return (
        union_by_name(dfs)
        .groupBy(*tasks.columns)
        .agg(
            F.count_if("is_event").alias("rows_inserted_to_changelog"),
            F.max("possible_missed_window").alias("possible_missed_window"),
        )
        .withColumns(
            {
                "error_msg": error_msg,
                "status": F.when(error_msg.isNull(), OK).otherwise(ERROR),
            }
        )
    )
