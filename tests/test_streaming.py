"""Tests for streaming jobs over multiple micro-batches, with restarts and crashes in between."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stampwatch import TableSpec
from stampwatch.frames import union_by_name
from stampwatch.model import (
    CHANGE_LOG,
    COUNT,
    HEARTBEAT_LOG,
    RUN_LOG,
    SEEN_PKS,
    TIME,
    build_schema,
)
from stampwatch.plans.maintenance import read_retained_history
from stampwatch.queries import freshness_sql, streams_sql
from stampwatch.queries.dataset import (
    AS_OF,
    CAPTURE_SCHEMA,
    FACT_TABLES,
    REQ,
    STATUS_TABLES,
    ExportedDataset,
)
from stampwatch.sources.scan import scan_source
from stampwatch.state.folders import VersionedFolder
from stampwatch.streaming import changes, monitors, service, volume
from stampwatch.streaming.output import Part, StreamOutput, read_parquet_stream
from tests.awkward_export import SCHEMAS
from tests.support import (
    assert_one_row_per_key,
    assert_percentiles_close,
    assert_tables_equal,
    make_timestamp,
    create_df,
    collect_sorted_tuples,
    write_parquet_file,
)


@pytest.fixture
def output(folder, monkeypatch):
    """Return a stream output that compacts after just two batches and then deletes the originals."""
    monkeypatch.setattr("stampwatch.streaming.output.MERGE_AFTER", 2)
    return StreamOutput(folder / "output", grace=timedelta(0))


@pytest.fixture
def feed(spark, awkward, tmp_path, monkeypatch):
    """Return a function that feeds tables to a job in three batches, restarting it for each.

    Crashes are injected just before the first batch commits and just after the second commits.
    """
    original_commit = VersionedFolder.commit

    def crash_before_commit(versions, draft, **metadata):
        raise OSError("made-up crash")

    def crash_after_commit(versions, draft, **metadata):
        original_commit(versions, draft, **metadata)
        raise OSError("made-up crash")

    def run_in_batches(start_query, *tables, order_by=None):
        rank_expr = f"dense_rank() OVER (ORDER BY {order_by or 'hash(t)'})"
        for batch_index, failing_commit in enumerate(
            [crash_before_commit, crash_after_commit, None]
        ):
            for table in tables:
                batch = awkward.sql(
                    f"""
                    SELECT * EXCLUDE (place) FROM (SELECT *, {rank_expr} AS place FROM {table} t)
                    QUALIFY 3 * (place - 1) // max(place) OVER () = {batch_index} ORDER BY hash(place)"""
                )
                (tmp_path / table).mkdir(exist_ok=True)
                pq.write_table(batch, tmp_path / table / f"{batch_index}.parquet")
            streams = [
                read_parquet_stream(spark, str(tmp_path / name), SCHEMAS[name])
                for name in tables
            ]
            if failing_commit:
                with monkeypatch.context() as patch:
                    patch.setattr(VersionedFolder, "commit", failing_commit)
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        start_query(*streams).awaitTermination()
            start_query(*streams).awaitTermination()

    return run_in_batches


def test_ticks(feed, output, awkward):
    feed(
        lambda log_df: monitors.stream_ticks(log_df, output),
        "heartbeat_log",
        order_by="observed_at",
    )
    assert_tables_equal(
        output.appended(monitors.TICKS).toArrow(), awkward.sql(streams_sql.STREAM_TICKS)
    )


def test_error_alerts(feed, output, awkward):
    feed(
        lambda log_df: monitors.stream_error_alerts(log_df, output),
        "run_log",
        order_by="started_at",
    )
    alerts = output.appended(monitors.ALERTS).toArrow()
    assert_tables_equal(alerts, awkward.sql(streams_sql.STREAM_ERROR_ALERTS))


def test_freshness(feed, output, awkward):
    feed(lambda log_df: monitors.stream_freshness(log_df, output), "heartbeat_log")
    actual = output.latest(monitors.FRESHNESS).toArrow()
    assert_tables_equal(actual, awkward.sql(freshness_sql.CURRENT_FRESHNESS))


def test_change_volume(feed, output, awkward):
    feed(lambda log_df: volume.stream_change_volume(log_df, output), "change_log")
    windows_df = volume.read_volume_windows(output)
    key_cols = ["window_start", "target_table", "change_type"]
    assert_percentiles_close(
        windows_df.toArrow(), awkward.sql(streams_sql.WINDOW_LATENCIES), key_cols, 0.01
    )


def assert_events(output, allowed_rows, key_width):
    events_df = output.appended(changes.EVENTS).select(*allowed_rows.column_names)
    assert_one_row_per_key(
        events_df.toArrow(), allowed_rows, allowed_rows.column_names[:key_width]
    )


def test_lag_breaches(feed, output, awkward):
    feed(lambda log_df: changes.stream_lag_breaches(log_df, output), "change_log")
    assert_events(output, awkward.sql(streams_sql.BREACHING_ROWS), 4)


def test_flagged_changes(feed, output, awkward):
    def start_query(captures_df):
        return changes.stream_flagged_changes(
            scan_source(captures_df, REQ), [REQ], output
        )

    feed(start_query, "req_captures")
    assert_events(output, awkward.sql(streams_sql.STREAM_FLAGGED_CHANGES), 4)


@pytest.mark.parametrize(
    ("job", "specs", "statement", "key_width"),
    [
        (changes.stream_inserts, STATUS_TABLES, streams_sql.UNSEEN_STATUS_ROWS, 2),
        (changes.stream_fact_inserts, FACT_TABLES, streams_sql.UNSEEN_FACT_ROWS, 1),
    ],
    ids=["status tables", "facts"],
)
def test_inserts(spark, feed, output, awkward, job, specs, statement, key_width):
    seen_df = ExportedDataset(spark, str(awkward.path)).read(SEEN_PKS)
    if job is changes.stream_inserts:
        seen_df = read_parquet_stream(
            spark, str(awkward.path / "seen_pks.parquet"), SEEN_PKS.schema
        )

    def start_query(*source_dfs):
        return job(
            union_by_name(map(scan_source, source_dfs, specs)),
            seen_df,
            specs,
            output,
            lambda: AS_OF,
        )

    feed(start_query, *[spec.name.lower() for spec in specs])
    assert_events(output, awkward.sql(statement), key_width)


def test_batches_are_compacted_into_few_folders(spark, tmp_path, output):
    part = Part("numbers", build_schema(n=COUNT))
    (tmp_path / "numbers").mkdir()
    for n in range(9):
        write_parquet_file(tmp_path / "numbers" / f"{n}.parquet", part.schema, [(n,)])
    numbers_df = read_parquet_stream(
        spark, str(tmp_path / "numbers"), part.schema, maxFilesPerTrigger=1
    )
    query = output.start(
        numbers_df, lambda batch_df, folder: part.store(folder, batch_df), [part]
    )
    query.awaitTermination()
    result_df = output.appended(part)
    assert collect_sorted_tuples(result_df) == list(zip(range(9)))
    assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) == 2
    assert len(list(tmp_path.glob("output/batches/version=*"))) == 2


def test_fact_key_stays_in_state_until_latest_event_leaves_lookback(
    spark, tmp_path, output
):
    spec = TableSpec("F", "id", "time", lookback_hours=2)
    schema = build_schema(id=COUNT, time=TIME)
    future_ts = make_timestamp("10:00") + timedelta(days=7)
    (tmp_path / "facts").mkdir()
    facts_df = scan_source(
        read_parquet_stream(spark, str(tmp_path / "facts"), schema), spec
    )

    def ingest_and_get_keys(now, *facts):
        write_parquet_file(tmp_path / "facts" / f"{now.hour}.parquet", schema, facts)
        seen_df = create_df(spark, SEEN_PKS.schema, [])
        changes.stream_fact_inserts(
            facts_df, seen_df, [spec], output, lambda: now
        ).awaitTermination()
        return [
            key
            for (key,) in collect_sorted_tuples(
                output.appended(changes.SEEN_KEYS), "row_pk"
            )
        ]

    assert ingest_and_get_keys(
        make_timestamp("10:00"), (1, make_timestamp("10:00")), (2, future_ts)
    ) == ["1", "2"]
    assert ingest_and_get_keys(
        make_timestamp("11:00"),
        (1, make_timestamp("10:00")),
        (3, make_timestamp("10:30")),
    ) == ["1", "2", "3"]
    assert ingest_and_get_keys(
        make_timestamp("12:00"), (3, make_timestamp("10:15"))
    ) == ["1", "2", "3", "3"]
    assert ingest_and_get_keys(
        make_timestamp("13:00"),
        (1, make_timestamp("10:00")),
        (2, future_ts),
        (4, make_timestamp("11:00")),
    ) == ["2"]
    assert collect_sorted_tuples(output.appended(changes.EVENTS), "row_pk") == list(
        zip("123")
    )


def test_watch_polls_on_every_trigger_and_runs_other_jobs_when_due(tmp_path, state):
    source_path = write_parquet_file(
        tmp_path / "t.parquet",
        build_schema(id=COUNT, time=TIME),
        [(1, make_timestamp("09:00"))],
    )
    specs = [TableSpec("F", "id", "time", sweep=True, location=source_path)]

    def watch_until_clock_exhausted(*times):
        clock = [make_timestamp(time) for time in reversed(times)].pop
        query = service.watch(
            specs, state, timedelta(seconds=0.1), clock, maintained=True
        )
        with pytest.raises(StreamingQueryException, match="pop from empty list"):
            query.awaitTermination()

    watch_until_clock_exhausted("10:00", "10:00:30", "10:00:45")
    watch_until_clock_exhausted("10:01")
    assert collect_sorted_tuples(
        state.read(RUN_LOG), "started_at", "task_kind", "rows_inserted_to_changelog"
    ) == [
        (make_timestamp("10:00"), "heartbeat_and_changes", 1),
        (make_timestamp("10:00:30"), "snapshot_diff", 0),
        (make_timestamp("10:01"), "heartbeat_and_changes", 0),
    ]
    assert collect_sorted_tuples(
        read_retained_history(state), "tier", "event_count"
    ) == [("detail", 1)]


def test_rejected_capture_blocks_later_captures_until_complete_or_withdrawn(
    tmp_path, state
):
    inbox = state.folder / "inbox"
    location = tmp_path / "captures"
    location.mkdir()

    def write_capture(time, keys, announced_count=None):
        rows = [
            (key, make_timestamp(time), 1, "clerk", None, 1, make_timestamp(time), "I")
            for key in keys
        ]
        write_parquet_file(
            location / f"{make_timestamp(time):%H%M}-{keys[0]}.parquet",
            CAPTURE_SCHEMA,
            rows,
        )
        if announced_count:
            service.announce(
                inbox,
                service.Capture(make_timestamp(time), str(location), announced_count),
            )

    def poll_and_get_heartbeat_times():
        service.stream_poll(inbox, REQ, CAPTURE_SCHEMA, state).awaitTermination()
        return [
            f"{time:%H:%M}"
            for (time,) in collect_sorted_tuples(
                state.read(HEARTBEAT_LOG), "observed_at"
            )
        ]

    write_capture("09:59", [1, 2, 3], announced_count=3)
    write_capture("10:00", [1], announced_count=3)
    write_capture("10:05", [1, 2, 4], announced_count=3)
    service.announce(
        inbox, service.Capture(make_timestamp("10:06"), str(tmp_path / "nowhere"), 3)
    )
    write_capture("10:07", [1, 2, 4], announced_count=3)
    write_capture("10:10", [1])
    assert poll_and_get_heartbeat_times() == [] and state.read(CHANGE_LOG).isEmpty()
    write_capture("10:00", [2, 3])
    assert poll_and_get_heartbeat_times() == ["10:00", "10:05"]
    service.announce(inbox, service.Capture(make_timestamp("10:06")))
    assert poll_and_get_heartbeat_times() == ["10:00", "10:05", "10:07"]

    assert collect_sorted_tuples(state.read(CHANGE_LOG), "change_type", "row_pk") == [
        ("D", "3"),
        ("I", "4"),
    ]
    failed_runs = collect_sorted_tuples(
        state.read(RUN_LOG).where("status != 'OK'"), "started_at", "status"
    )
    assert failed_runs == [
        (make_timestamp("10:00"), "ERROR"),
        (make_timestamp("10:06"), "ERROR"),
    ]
    # The latest capture may still be receiving rows, so a row count does not prove it is complete.
    last_announced_at = service.get_last_announced_time(inbox)
    assert (
        service.list_finished_captures(state.spark, str(location), last_announced_at)
        == []
    )


@pytest.mark.parametrize(
    ("job", "log", "row"),
    [
        (
            monitors.stream_ticks,
            HEARTBEAT_LOG,
            {"heartbeat_id": "1", "max_source_ts": make_timestamp("08:00")},
        ),
        (
            monitors.stream_error_alerts,
            RUN_LOG,
            {"run_id": "1", "task_kind": "", "status": "OK"},
        ),
    ],
    ids=["ticks", "alerts"],
)
def test_out_of_order_batch_fails_the_job(spark, tmp_path, output, job, log, row):
    def run_batch(time):
        values = row | {"target_table": "T", log.time_column: make_timestamp(time)}
        path = tmp_path / "log" / f"{make_timestamp(time).hour}.parquet"
        path.parent.mkdir(exist_ok=True)
        write_parquet_file(path, log.schema, [tuple(map(values.get, log.columns))])
        job(
            read_parquet_stream(spark, str(path.parent), log.schema), output
        ).awaitTermination()

    run_batch("10:00")
    with pytest.raises(StreamingQueryException, match="out of order"):
        run_batch("09:00")


def test_compaction_keeps_one_row_per_pane_and_window(spark, tmp_path, output):
    (tmp_path / "log").mkdir()
    for n in range(4):
        event = str(n), "T", "U", "1", None, "U", make_timestamp("10:00"), n
        write_parquet_file(
            tmp_path / "log" / f"{n}.parquet", CHANGE_LOG.schema, [event]
        )
    events_df = read_parquet_stream(
        spark, str(tmp_path / "log"), CHANGE_LOG.schema, maxFilesPerTrigger=1
    )
    volume.stream_change_volume(events_df, output).awaitTermination()
    assert collect_sorted_tuples(output.appended(volume.PANES), "event_count") == [(4,)]
    assert (
        collect_sorted_tuples(output.appended(volume.WINDOW_UPDATES), "event_count")
        == [(4,)] * 24
    )
