"""Tests for seeding, polling and sweeping a small table, including restart and failure recovery."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stampwatch import (
    StateStore,
    TableSpec,
    init_state,
    poll_cycle,
    seed,
    snapshot_sweep,
)
from stampwatch.model import (
    CHANGE_LOG,
    COUNT,
    HEARTBEAT_LOG,
    INITIAL_WATERMARK,
    PK_SNAPSHOT,
    RUN_LOG,
    SEEN_PKS,
    TEXT,
    TIME,
    WATERMARK_STATE,
    build_schema,
)
from stampwatch.operators import audit, cadence, latency
from stampwatch.plans.maintenance import rebuild_marks
from stampwatch.plans.poll import poll_steps
from stampwatch.plans.replay import CaptureOrderError, replay_captures, replay_steps
from stampwatch.plans.runs import WriteStep, stop_after
from stampwatch.plans.sweep import sweep_steps
from stampwatch.session import parallel_map
from stampwatch.state.store import SNAPSHOTS
from tests.support import (
    make_timestamp,
    create_df,
    collect_sorted_tuples,
    write_parquet_file,
)

SCHEMA = build_schema(id=COUNT, stamp=TIME, flag=TEXT)
SPEC = TableSpec("T", "id", "stamp", "flag", flagged_deletes=True, sweep=True)

FIRST_SNAPSHOT = [
    (1, make_timestamp("09:45"), "I"),
    (2, make_timestamp("09:45"), "U"),
    (3, make_timestamp("09:45"), "I"),
    (4, make_timestamp("09:45"), "I"),
]
SECOND_SNAPSHOT = [
    (1, make_timestamp("09:55"), "U"),
    (2, make_timestamp("09:45"), "U"),
    (3, make_timestamp("09:55"), "D"),
    (5, make_timestamp("09:55"), "I"),
    (6, make_timestamp("09:55"), "U"),
    (7, make_timestamp("09:44:00"), "I"),
    (8, make_timestamp("09:44:01"), "I"),
]
THIRD_SNAPSHOT = [
    SECOND_SNAPSHOT[0],
    (2, make_timestamp("10:05:01"), "U"),
    (4, make_timestamp("10:05:01"), "I"),
    *SECOND_SNAPSHOT[2:],
]


@pytest.fixture
def holding(tmp_path):
    """Return a factory that writes rows to Parquet and returns a one-item list of table specs."""

    def make_specs(rows, spec=SPEC):
        path = tmp_path / f"source-{len(list(tmp_path.glob('source-*')))}.parquet"
        return [replace(spec, location=write_parquet_file(path, SCHEMA, rows))]

    return make_specs


def events(state):
    columns = "observed_at", "change_type", "row_pk", "observation_latency_sec"
    return collect_sorted_tuples(state.read(CHANGE_LOG), *columns)


def collect_state_contents(state):
    """Collect every state table except the run log, which records each attempt separately."""
    tables = CHANGE_LOG, HEARTBEAT_LOG, SEEN_PKS, PK_SNAPSHOT, WATERMARK_STATE
    return {table.name: collect_sorted_tuples(state.read(table)) for table in tables}


def get_run_statuses(state):
    return [
        status
        for *_, status in collect_sorted_tuples(
            state.read(RUN_LOG), "started_at", "run_id", "status"
        )
    ]


def test_seed_poll_and_sweep_end_to_end(state, holding):
    seed(holding(FIRST_SNAPSHOT), state, make_timestamp("09:59"))
    assert state.read(CHANGE_LOG).isEmpty() and state.read(RUN_LOG).isEmpty()
    poll_cycle(holding(FIRST_SNAPSHOT), state, make_timestamp("10:00"))
    poll_cycle(holding(FIRST_SNAPSHOT), state, make_timestamp("10:01"))
    poll_cycle(holding(SECOND_SNAPSHOT), state, make_timestamp("10:02"))
    snapshot_sweep(holding(SECOND_SNAPSHOT), state, make_timestamp("10:05"))
    poll_cycle(holding(SECOND_SNAPSHOT), state, make_timestamp("10:35"))
    poll_cycle(holding(THIRD_SNAPSHOT), state, make_timestamp("10:36"))

    # Key 7 is exactly on the window boundary and is missed; key 4 reappears without an event.
    assert events(state) == [
        (make_timestamp("10:00"), "U", "2", 900),
        (make_timestamp("10:02"), "D", "3", 420),
        (make_timestamp("10:02"), "I", "5", 420),
        (make_timestamp("10:02"), "I", "6", 420),
        (make_timestamp("10:02"), "I", "8", 1079),
        (make_timestamp("10:02"), "U", "1", 420),
        (make_timestamp("10:02"), "U", "6", 420),
        (make_timestamp("10:05"), "D", "4", None),
        (make_timestamp("10:36"), "U", "2", 1859),
    ]
    heartbeats_df, runs_df, changes_df = map(
        state.read, (HEARTBEAT_LOG, RUN_LOG, CHANGE_LOG)
    )
    count_columns = "row_count", "cdc_i_count", "cdc_u_count", "cdc_d_count"
    assert collect_sorted_tuples(
        heartbeats_df, "observed_at", "staleness_sec", *count_columns
    ) == [
        (make_timestamp("10:00"), 900, 4, 3, 1, 0),
        (make_timestamp("10:01"), 960, 4, 3, 1, 0),
        (make_timestamp("10:02"), 420, 7, 3, 3, 1),
        (make_timestamp("10:35"), 2400, 7, 3, 3, 1),
        (make_timestamp("10:36"), 1859, 8, 4, 3, 1),
    ]
    assert get_run_statuses(state) == ["OK"] * 6
    missed_window_runs = collect_sorted_tuples(
        runs_df.where("possible_missed_window"), "started_at"
    )
    assert missed_window_runs == [
        (make_timestamp("10:00"),),
        (make_timestamp("10:36"),),
    ]
    cycles_df = cadence.cdc_cycles(cadence.cdc_ticks(heartbeats_df))
    assert collect_sorted_tuples(cycles_df, "interval_sec", "cycle_sec") == [
        (60, None),
        (60, 2040),
    ]
    volume_df = latency.exact_change_volume(changes_df)
    assert collect_sorted_tuples(
        volume_df, "change_type", "event_count", "p50_latency_sec", "p95_latency_sec"
    ) == [
        ("D", 2, 420, 420),
        ("I", 3, 420, pytest.approx(1013.1)),
        ("U", 4, 660, pytest.approx(1715.15)),
    ]
    # The sweep did find key 7, so the audit can report that the poll missed it.
    assert collect_sorted_tuples(audit.state_audit(state.read)) == [
        ("snapshot_not_seen", "T", 1)
    ]
    assert audit.run_count_reconciliation(runs_df, changes_df).isEmpty()


def test_edge_case_rows_emit_each_event_once(state, holding):
    rows = [
        (None, make_timestamp("09:00"), "U"),
        (1, None, "U"),
        (1, None, "U"),
        (2, make_timestamp("09:30"), "I"),
        (2, make_timestamp("09:00"), None),
        (2, make_timestamp("09:00"), "u"),
        (3, make_timestamp("11:00:00.5"), "I"),
    ]
    for poll_time in ("10:00", "10:01"):
        poll_cycle(holding(rows), state, make_timestamp(poll_time))
    columns = "change_type", "row_pk", "cdcstatus_observed", "observation_latency_sec"
    assert collect_sorted_tuples(state.read(CHANGE_LOG), *columns) == [
        ("I", "2", "u", 3600),
        ("I", "3", "I", -3600),
        ("U", "1", "U", None),
    ]


def test_fact_table_is_seeded_and_polled_within_lookback(state, holding):
    fact_spec = TableSpec("F", "id", "stamp", lookback_hours=2)
    lookback_start = make_timestamp("08:00")
    rows = [(1, make_timestamp("09:00"), "U"), (2, make_timestamp("06:00"), "U")]
    for _ in range(2):
        seed(holding(rows, fact_spec), state, make_timestamp("09:59"))
    assert collect_sorted_tuples(state.read(SEEN_PKS), "pk_value") == [("1",)]
    assert collect_sorted_tuples(state.read(WATERMARK_STATE)) == [
        ("F", "STAMP", None, INITIAL_WATERMARK, make_timestamp("09:59"))
    ]
    rows += [
        (3, lookback_start, "U"),
        (4, lookback_start + timedelta(microseconds=1), "U"),
    ]
    poll_cycle(holding(rows, fact_spec), state, make_timestamp("10:00"))
    assert collect_sorted_tuples(
        state.read(CHANGE_LOG), "row_pk", "cdcstatus_observed"
    ) == [("4", "I")]


def test_silent_delete_is_logged_once_and_empty_source_deletes_all_keys(state, holding):
    seed(holding(FIRST_SNAPSHOT), state, make_timestamp("09:59"))
    for sweep_time, rows in [
        ("10:05", FIRST_SNAPSHOT[:3]),
        ("10:10", FIRST_SNAPSHOT),
        ("10:15", []),
        ("10:20", []),
    ]:
        snapshot_sweep(holding(rows), state, make_timestamp(sweep_time))
    assert collect_sorted_tuples(state.read(CHANGE_LOG), "observed_at", "row_pk") == [
        (make_timestamp("10:05"), "4"),
        *[(make_timestamp("10:15"), key) for key in "123"],
    ]
    assert state.read(PK_SNAPSHOT).isEmpty()


def test_poll_and_sweep_can_run_concurrently(state, holding):
    seed(holding(FIRST_SNAPSHOT), state, make_timestamp("09:59"))
    specs = holding(SECOND_SNAPSHOT)
    parallel_map(
        lambda job: job(specs, state, make_timestamp("10:00")),
        [poll_cycle, snapshot_sweep],
    )
    runs = collect_sorted_tuples(
        state.read(RUN_LOG), "status", "rows_inserted_to_changelog"
    )
    assert runs == [("OK", 1), ("OK", 8)]
    assert len(events(state)) == 9


def test_concurrent_polls_are_serialized_without_duplicate_events(
    spark, state, holding
):
    seed(holding(FIRST_SNAPSHOT), state, make_timestamp("09:59"))
    specs = holding(SECOND_SNAPSHOT)
    stores = [StateStore(spark.newSession(), state.folder.path) for _ in range(3)]
    parallel_map(
        lambda store: poll_cycle(specs, store, make_timestamp("10:00")), stores
    )
    runs = collect_sorted_tuples(
        state.read(RUN_LOG), "status", "rows_inserted_to_changelog"
    )
    assert runs == [("OK", 0), ("OK", 0), ("OK", 8)]
    assert len(set(events(state))) == len(events(state)) == 8


def test_run_finish_time_is_recorded_per_source(spark, state, holding):
    sleep_expr = "reflect('java.lang.Thread', 'sleep', 6000L) AS flag"
    spark.range(1).selectExpr(
        "id", "now() AS stamp", sleep_expr
    ).createOrReplaceTempView("slow")
    slow_spec = replace(SPEC, name="SLOW", format="table", location="slow")
    poll_cycle([slow_spec, *holding(FIRST_SNAPSHOT)], state, make_timestamp("10:00"))
    finish_times = dict(
        collect_sorted_tuples(state.read(RUN_LOG), "target_table", "finished_at")
    )
    assert (
        make_timestamp("10:00")
        < finish_times["T"]
        < finish_times["SLOW"] - timedelta(seconds=3)
    )


def test_sweep_does_not_rewrite_snapshots_of_other_tables(state, holding):
    other_spec = replace(SPEC, name="t")
    seed(
        holding(FIRST_SNAPSHOT) + holding(FIRST_SNAPSHOT, other_spec),
        state,
        make_timestamp("09:59"),
    )
    other_files = state.read(PK_SNAPSHOT, of=[other_spec]).inputFiles()
    snapshot_sweep(holding(SECOND_SNAPSHOT), state, make_timestamp("10:05"))
    assert set(other_files) < set(state.read(PK_SNAPSHOT).inputFiles())
    assert collect_sorted_tuples(
        state.read(PK_SNAPSHOT).groupBy("target_table").count()
    ) == [("T", 7), ("t", 4)]
    assert [
        len(state.table_versions(SNAPSHOTS, s).superseded()) for s in (SPEC, other_spec)
    ] == [1, 0]


def test_failing_table_keeps_its_state_and_does_not_block_others(spark, state, holding):
    broken_spec = replace(SPEC, name="BROKEN")
    seed(
        holding(FIRST_SNAPSHOT) + holding(FIRST_SNAPSHOT, broken_spec),
        state,
        make_timestamp("09:59"),
    )
    # Inject an error that is raised only when rows are read.
    failing_expr = "if(id < 3, id, raise_error(repeat('x', 900))) AS id"
    source_df = spark.range(4).selectExpr(failing_expr, "now() AS stamp", "'U' AS flag")
    source_df.createOrReplaceTempView("failing")
    specs = [
        replace(broken_spec, format="table", location="failing"),
        *holding(SECOND_SNAPSHOT),
    ]
    before = collect_state_contents(state)
    poll_cycle(specs, state, make_timestamp("10:00"))
    snapshot_sweep(specs, state, make_timestamp("10:05"))

    for name, rows in collect_state_contents(state).items():
        assert [r for r in rows if "BROKEN" in r] == [
            r for r in before[name] if "BROKEN" in r
        ]
    runs_df = state.read(RUN_LOG).withColumn("error_chars", F.length("error_msg"))
    assert collect_sorted_tuples(
        runs_df, "target_table", "status", "rows_inserted_to_changelog", "error_chars"
    ) == [
        ("BROKEN", "ERROR", 0, 500),
        ("BROKEN", "ERROR", 0, 500),
        ("T", "OK", 1, None),
        ("T", "OK", 8, None),
    ]


def test_corrupt_file_fails_sweep_even_with_ignore_corrupt_files(spark, state, holding):
    seed(holding(FIRST_SNAPSHOT), state, make_timestamp("09:59"))
    [spec] = holding(FIRST_SNAPSHOT[:2])
    # Simulate corruption by adding a second source file that is not valid Parquet.
    Path(f"{spec.location}.rest").write_text("not the other two rows")
    lenient_session = spark.newSession()
    lenient_session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    glob_spec = replace(spec, location=f"{spec.location}*")
    snapshot_sweep(
        [glob_spec],
        StateStore(lenient_session, state.folder.path),
        make_timestamp("10:05"),
    )
    assert get_run_statuses(state) == ["ERROR"]
    assert events(state) == []


def test_task_retries_do_not_double_count(spark, state):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    source_df = spark.range(100, numPartitions=2).selectExpr(
        "id", "DATE '2024-01-01' stamp", "'U' flag"
    )
    source_df.mapInArrow(
        fail_on_first_attempt, source_df.schema
    ).createOrReplaceTempView("flaky")
    poll_cycle(
        [replace(SPEC, format="table", location="flaky")],
        state,
        make_timestamp("10:00"),
    )
    assert collect_sorted_tuples(state.read(HEARTBEAT_LOG), "row_count") == [(100,)]
    assert collect_sorted_tuples(
        state.read(RUN_LOG), "status", "rows_inserted_to_changelog"
    ) == [("OK", 200)]
    assert len(set(events(state))) == state.read(CHANGE_LOG).count() == 200


def test_write_failure_marks_runs_as_error_and_reraises(state, holding):
    class DiskFullStateStore(StateStore):
        def replace(self, *args):
            raise OSError("no space left")

    with pytest.raises(OSError, match="no space left"):
        poll_cycle(
            holding(FIRST_SNAPSHOT),
            DiskFullStateStore(state.spark, state.folder.path),
            make_timestamp("10:00"),
        )
    runs = collect_sorted_tuples(
        state.read(RUN_LOG), "status", "error_msg", "rows_inserted_to_changelog"
    )
    assert runs == [("ERROR", "OSError: no space left", 5)]


def assert_restarts_are_idempotent(folder, setup, make_steps, stop_points):
    """Assert that restarting after each write produces the same state as an uninterrupted run."""

    def run_with_restart(stop_point):
        state = init_state(
            folder.spark, (folder / f"stopped-{stop_point and stop_point.name}").path
        )
        setup(state)
        if stop_point:
            stop_after(stop_point, make_steps(state))
        executed_steps = list(make_steps(StateStore(folder.spark, state.folder.path)))
        return executed_steps, collect_state_contents(state), get_run_statuses(state)

    (all_steps, expected, _), *restart_results = parallel_map(
        run_with_restart, [None, *stop_points]
    )
    assert all_steps == stop_points
    for stop_point, (executed_steps, actual, statuses) in zip(
        stop_points, restart_results, strict=True
    ):
        assert actual == expected, stop_point
        assert not executed_steps or statuses[-1] == "OK"


def test_poll_can_restart_after_any_write(folder, holding):
    initial_specs = holding(FIRST_SNAPSHOT)
    updated_specs = holding(SECOND_SNAPSHOT)
    assert_restarts_are_idempotent(
        folder,
        lambda state: seed(initial_specs, state, make_timestamp("09:59")),
        lambda state: poll_steps(updated_specs, state, make_timestamp("10:02")),
        [WriteStep.RUNS_OPENED, WriteStep.EVENTS, WriteStep.SEEN_KEYS, WriteStep.MARKS],
    )


def test_sweep_can_restart_after_any_write(folder, holding):
    initial_specs = holding(FIRST_SNAPSHOT)
    updated_specs = holding(SECOND_SNAPSHOT)
    assert_restarts_are_idempotent(
        folder,
        lambda state: seed(initial_specs, state, make_timestamp("09:59")),
        lambda state: sweep_steps(updated_specs, state, make_timestamp("10:05")),
        [
            WriteStep.RUNS_OPENED,
            WriteStep.SNAPSHOT_DRAFTED,
            WriteStep.SILENT_DELETES,
            WriteStep.SNAPSHOT,
        ],
    )


def test_partially_written_snapshot_is_never_read(state, holding):
    seed(holding(FIRST_SNAPSHOT), state, make_timestamp("09:59"))
    stop_after(
        WriteStep.SILENT_DELETES,
        sweep_steps(holding(SECOND_SNAPSHOT), state, make_timestamp("10:05")),
    )
    uncommitted_files = list(
        Path(state.folder.path).rglob("version=*01-*/present=true/*.parquet")
    )
    assert uncommitted_files
    for file in uncommitted_files:
        # Truncate the file to simulate a writer crash.
        file.write_bytes(file.read_bytes()[:40])
    assert collect_sorted_tuples(state.read(PK_SNAPSHOT), "pk_value") == list(
        zip("1234")
    )
    snapshot_sweep(holding(SECOND_SNAPSHOT), state, make_timestamp("10:05"))
    assert collect_sorted_tuples(state.read(PK_SNAPSHOT), "pk_value") == list(
        zip("1235678")
    )


# Key 4 disappears, then reappears flagged as deleted with a null timestamp. The table is then
# emptied and reloaded with older timestamps.
CAPTURES = {
    make_timestamp("09:59"): FIRST_SNAPSHOT,
    make_timestamp("10:00"): SECOND_SNAPSHOT,
    make_timestamp("10:01"): [
        *SECOND_SNAPSHOT,
        (4, None, "D"),
        (5, None, "D"),
        (9, make_timestamp("09:50"), "I"),
    ],
    make_timestamp("10:05"): [],
    make_timestamp("10:06"): FIRST_SNAPSHOT,
    make_timestamp("10:10"): [*THIRD_SNAPSHOT, (9, make_timestamp("09:50"), "I")],
}


def build_capture_archive(spark, capture_times):
    rows = [
        (captured_at, *row)
        for captured_at in capture_times
        for row in CAPTURES[captured_at]
    ]
    return (
        create_df(
            spark,
            "captured_at timestamp_ntz, id long, stamp timestamp_ntz, flag string",
            rows,
        ),
        create_df(
            spark,
            "target_table string, observed_at timestamp_ntz",
            [("T", ts) for ts in capture_times],
        ),
    )


def test_replay_matches_live_polling_regardless_of_batching(spark, folder, holding):
    capture_times = list(CAPTURES)

    def run_scenario(batches):
        state = init_state(spark, (folder / f"in-{len(batches)}-pieces").path)
        for batch in batches:
            captures_df, polls_df = build_capture_archive(spark, batch)
            rebuild_marks(state, make_timestamp("23:00"))
            replay_captures(captures_df, SPEC, state, polls_df)
        if not batches:
            seed(holding(FIRST_SNAPSHOT), state, capture_times[0])
            for captured_at in capture_times[1:]:
                poll_cycle(holding(CAPTURES[captured_at]), state, captured_at)
                if captured_at.minute % 5 == 0:
                    snapshot_sweep(holding(CAPTURES[captured_at]), state, captured_at)
        return collect_state_contents(state), collect_sorted_tuples(
            state.read(RUN_LOG).drop("run_id", "finished_at")
        )

    live, single_batch, overlapping_batches = parallel_map(
        run_scenario, [[], [capture_times], [capture_times[:3], capture_times]]
    )
    assert single_batch == live
    assert overlapping_batches == live


def test_replay_can_restart_after_any_write(spark, folder):
    captures_df, polls_df = build_capture_archive(spark, list(CAPTURES))
    write_steps = [
        WriteStep.EVENTS,
        WriteStep.SEEN_KEYS,
        WriteStep.SILENT_DELETES,
        WriteStep.SNAPSHOT,
        WriteStep.MARKS,
    ]
    assert_restarts_are_idempotent(
        folder,
        lambda state: None,
        lambda state: replay_steps(captures_df, SPEC, state, polls_df),
        [WriteStep.RUNS_OPENED, *write_steps],
    )


@pytest.mark.parametrize("overtaken_by", ["a seed", "a replay"])
def test_replay_rejects_out_of_order_captures(spark, state, holding, overtaken_by):
    if overtaken_by == "a seed":
        seed(holding(THIRD_SNAPSHOT), state, make_timestamp("11:00"))
    else:
        replay_captures(
            build_capture_archive(
                spark, [make_timestamp("09:59"), make_timestamp("10:06")]
            )[0],
            SPEC,
            state,
        )
    before = collect_state_contents(state)
    with pytest.raises(CaptureOrderError):
        replay_captures(build_capture_archive(spark, list(CAPTURES))[0], SPEC, state)
    assert collect_state_contents(state) == before
