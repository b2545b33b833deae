"""Long-running service that polls live tables on a schedule, or table captures as they arrive.

Row counts and missing-key detection are wrong on a partial table, and a file stream can split a
capture across micro-batches. The stream therefore carries announcements, which a capture's writer
publishes once the capture is complete.
"""

import json
import time
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stampwatch.frames import union_by_name
from stampwatch.functions.times import DAY, Clock, timestamp_ntz_literal, utc_now
from stampwatch.model import COUNT, POLL_TASK, TEXT, TIME, build_schema
from stampwatch.operators.captures import CAPTURED_AT
from stampwatch.operators.heartbeats import build_poll_schedule
from stampwatch.operators.sequences import last_row_per_group
from stampwatch.plans.maintenance import maintain
from stampwatch.plans.poll import poll_cycle
from stampwatch.plans.replay import CaptureOrderError, replay_captures
from stampwatch.plans.runs import as_tasks, record_runs
from stampwatch.plans.sweep import snapshot_sweep
from stampwatch.session import try_parallel_map
from stampwatch.sources.watch_list import TableSpec, WatchList
from stampwatch.state.folders import Folder
from stampwatch.state.store import BACKLOGS, POLLER, StateStore
from stampwatch.streaming.output import start_foreach_batch

POLL_INTERVAL = timedelta(minutes=1)
POLLS_PER_SWEEP = 5

ANNOUNCEMENT_SCHEMA = build_schema(
    captured_at=TIME, location=TEXT, row_count=COUNT, serial=COUNT
)

# After extended downtime, the backlog is processed this many captures at a time.
MAX_CAPTURES_PER_PASS = 240


class Capture(NamedTuple):
    """A table snapshot: the `row_count` rows with this `captured_at` in Parquet at `location`.

    Announcing a capture without a location withdraws it, so it no longer blocks later captures.
    """

    captured_at: datetime
    location: str | None = None
    row_count: int = 0


def watch(
    specs: WatchList,
    state: StateStore,
    every: timedelta = POLL_INTERVAL,
    clock: Clock = utc_now,
    maintained: bool = False,
) -> StreamingQuery:
    """Poll the watched tables at interval `every`, and run a snapshot sweep every fifth poll.

    If `maintained` is set, daily maintenance runs between polls. A job that overruns delays the
    next poll, so jobs never overlap.
    """

    def process_batch(_, batch_id):
        poll_cycle(specs, state, clock())
        if batch_id % POLLS_PER_SWEEP == 0:
            snapshot_sweep(specs, state, clock())
        if maintained and batch_id % max(DAY // every, 1) == 0:
            maintain(specs, state, clock())

    checkpoint = state.folder / "checkpoints" / "watch"
    return start_foreach_batch(
        _create_trigger_stream(state.spark), process_batch, checkpoint, every
    )


def list_finished_captures(
    spark: SparkSession,
    location: str,
    after: datetime | None = None,
    closed: bool = False,
) -> list[Capture]:
    """List the fully written captures at `location` that are later than `after`, oldest first.

    A row count cannot prove completeness. A capture is finished once a later one has started, or
    if the writer declares the location `closed`, meaning that no write is in progress.
    """
    is_later = F.col(CAPTURED_AT) > timestamp_ntz_literal(after or datetime.min)
    counts = sorted(_count_rows_by_capture(spark, location, is_later).items())
    return [
        Capture(captured_at, location, row_count)
        for captured_at, row_count in counts[: None if closed else -1]
    ]


def announce(inbox: Folder, *captures: Capture) -> None:
    """Notify the service of finished captures, in order. A capture's latest announcement wins."""
    if captures:
        serial = time.time_ns()
        max_captured_at = max(capture.captured_at for capture in captures)
        lines = [
            json.dumps(
                capture._asdict() | {"serial": serial}, default=datetime.isoformat
            )
            for capture in captures
        ]
        inbox.publish_text(
            f"{max_captured_at:%Y%m%dT%H%M%S.%f}-{serial}.json", "\n".join(lines)
        )


def get_last_announced_time(inbox: Folder) -> datetime | None:
    name = next(inbox.names(), None)
    return datetime.fromisoformat(name.partition("-")[0]) if name else None


def stream_poll(
    inbox: Folder,
    spec: TableSpec,
    schema: StructType,
    state: StateStore,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start or resume polling the captures announced in `inbox`; see `replay_captures`.

    An ERROR run is recorded for a capture that is unreadable, out of order or does not match its
    announced row count. The capture stays in a persisted backlog, blocking all later ones, and is
    retried with every batch until it is polled or withdrawn. If `every` is unset, the service makes
    one attempt and stops.
    """
    spark = state.spark
    backlog = state.table_versions(BACKLOGS, spec)

    def process_batch(batch_df, _):
        latest_version = backlog.latest()
        pending_df = (
            latest_version.read(ANNOUNCEMENT_SCHEMA)
            if latest_version
            else batch_df.limit(0)
        )
        if not (announced_df := batch_df.where(F.isnotnull(CAPTURED_AT))).isEmpty():
            deduplicated_df = last_row_per_group(
                pending_df.union(announced_df), [CAPTURED_AT], ["serial"]
            )
            pending_df = backlog.replace(deduplicated_df.where(F.isnotnull("location")))
        while (
            next_rows := pending_df.select(*Capture._fields)
            .orderBy(CAPTURED_AT)
            .take(MAX_CAPTURES_PER_PASS)
        ):
            polled = _poll_captures_in_order(
                [Capture(*row) for row in next_rows], spec, schema, state
            )
            if polled:
                is_later = F.col(CAPTURED_AT) > timestamp_ntz_literal(
                    polled[-1].captured_at
                )
                pending_df = backlog.replace(pending_df.where(is_later))
            if len(polled) < len(next_rows):
                break

    inbox.create()
    announcements_df = spark.readStream.json(
        inbox.path, ANNOUNCEMENT_SCHEMA, mode="FAILFAST"
    )
    # The trigger stream forces a batch, and therefore a retry, even with no new announcements.
    input_df = union_by_name([announcements_df, _create_trigger_stream(spark)]).select(
        *ANNOUNCEMENT_SCHEMA.names
    )
    checkpoint = (state.folder / "checkpoints" / "captures").for_table(spec.name)
    return start_foreach_batch(input_df, process_batch, checkpoint, every)


def _poll_captures_in_order(
    captures: Sequence[Capture], spec: TableSpec, schema: StructType, state: StateStore
) -> list[Capture]:
    """Poll and return the captures before the first invalid one, which is logged as a failed run."""
    spark = state.spark
    capture_times = [capture.captured_at for capture in captures]
    in_range = F.col(CAPTURED_AT).between(
        timestamp_ntz_literal(capture_times[0]),
        timestamp_ntz_literal(capture_times[-1]),
    )
    counts_by_location, read_errors = try_parallel_map(
        lambda location: _count_rows_by_capture(spark, location, in_range),
        {c.location for c in captures},
    )

    def get_validation_error(capture):
        if capture.location in read_errors:
            return read_errors[capture.location]
        actual_count = counts_by_location[capture.location].get(capture.captured_at, 0)
        return (
            actual_count != capture.row_count
            and f"{actual_count} of {capture.row_count} rows have arrived"
        )

    valid_captures = list(
        takewhile(lambda capture: not get_validation_error(capture), captures)
    )
    first_error = next(filter(None, map(get_validation_error, captures)), None)
    try:
        if valid_captures:
            polls = build_poll_schedule(
                spark, [spec], *capture_times[: len(valid_captures)]
            )
            replay_captures(_read(spark, valid_captures, schema), spec, state, polls)
    except CaptureOrderError as error:
        valid_captures, first_error = [], str(error)
    if first_error:
        tasks = as_tasks(
            build_poll_schedule(spark, [spec], capture_times[len(valid_captures)]),
            POLL_TASK,
        )
        with state.turn(POLLER) as poller_state, record_runs(
            poller_state, tasks
        ) as results:
            results.errors[spec] = first_error
    return valid_captures


def _create_trigger_stream(spark: SparkSession) -> DataFrame:
    return spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)


def _count_rows_by_capture(
    spark: SparkSession, location: str, predicate: Column
) -> dict[datetime, int]:
    df = Folder(spark, location).read(build_schema(captured_at=TIME)).where(predicate)
    return dict(df.groupBy(CAPTURED_AT).count().collect())


def _read(
    spark: SparkSession, captures: Sequence[Capture], schema: StructType
) -> DataFrame:
    def read_location(location):
        capture_times = [
            timestamp_ntz_literal(c.captured_at)
            for c in captures
            if c.location == location
        ]
        return (
            Folder(spark, location)
            .read(schema)
            .where(F.col(CAPTURED_AT).isin(capture_times))
        )

    return union_by_name(
        map(read_location, sorted({capture.location for capture in captures}))
    )
