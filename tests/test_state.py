"""Tests for the state store and its maintenance jobs."""

import time
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stampwatch import (
    StateStore,
    init_state,
    poll_cycle,
    publish_live_views,
    register_views,
    set_clock,
)
from stampwatch.functions.times import timestamp_ntz_literal, utc_now
from stampwatch.model import (
    CHANGE_LOG,
    HEARTBEAT_LOG,
    RUN_LOG,
    SEEN_PKS,
    STATE_TABLES,
    WATERMARK_STATE,
)
from stampwatch.operators import summaries, upkeep
from stampwatch.plans import maintenance, replica, setup
from stampwatch.queries import jobs_sql
from stampwatch.queries.dataset import (
    APP_SKILLS,
    AS_OF,
    REPLICA_CONTENT,
    REQ_NOTES,
    ExportedDataset,
)
from stampwatch.session import try_parallel_map
from stampwatch.state import leases
from stampwatch.state.folders import (
    Folder,
    VersionedFolder,
    scratch_space,
    new_work_folder,
)
from tests.support import (
    assert_tables_equal,
    make_timestamp,
    create_df,
    collect_sorted_tuples,
)


@pytest.fixture
def export(spark, awkward):
    return ExportedDataset(spark, str(awkward.path))


def seen_keys(spark, *keys):
    return create_df(
        spark, SEEN_PKS.schema, [("T", key, make_timestamp("10:00")) for key in keys]
    )


def test_new_tables_are_empty_with_expected_schemas(state):
    for table in STATE_TABLES:
        assert state.read(table).schema == table.schema
        assert state.read(table).isEmpty()


def test_reading_uninitialized_state_raises(spark, folder):
    with pytest.raises(FileNotFoundError, match="run_log"):
        StateStore(spark, folder.path).read(RUN_LOG)


def test_loaded_rows_round_trip_and_survive_reinitialization(
    spark, state, export, awkward
):
    exported_dfs = {table: export.read(table) for table in STATE_TABLES}
    counts = setup.load_state(state, exported_dfs, AS_OF)
    reinitialized_state = init_state(spark, state.folder.path)
    assert not any(setup.load_state(reinitialized_state, exported_dfs, AS_OF).values())
    for table in STATE_TABLES:
        expected = awkward.sql(f"FROM {table.name}")
        assert_tables_equal(reinitialized_state.read(table).toArrow(), expected)
        assert counts[table.name] == len(expected)
    since = datetime(2024, 3, 12, 15)
    expected_recent = awkward.sql(f"FROM change_log WHERE observed_at >= '{since}'")
    assert_tables_equal(
        reinitialized_state.read(CHANGE_LOG, since).toArrow(), expected_recent
    )


@pytest.mark.parametrize("table", STATE_TABLES, ids=lambda table: table.name)
def test_null_in_required_column_fails_entire_write(spark, state, table):
    base_df = spark.range(2, numPartitions=2).withColumns(
        dict.fromkeys(table.required, F.lit("x"))
    )
    for column in table.required:
        invalid_df = base_df.withColumn(column, F.nullif(F.col("id"), F.lit(1)))
        with pytest.raises(Exception, match=f"{table.name}.{column} must not be null"):
            setup.append_log(state, table, invalid_df, AS_OF)
    assert state.read(table).isEmpty()


def test_append_ignores_orphaned_files_from_killed_write(spark, folder):
    # Simulate the files left by a write that was killed after one of its tasks finished.
    (folder / "_temporary/0/task_202401011000_0001_m_000000").store(
        seen_keys(spark, "abandoned")
    )
    folder.append(seen_keys(spark, "new"))
    assert collect_sorted_tuples(folder.read(), "pk_value") == [("new",)]


def test_missing_columns_use_defaults(spark, state):
    run_df = spark.sql("SELECT 'T' AS target_table, 'verify' AS task_kind")
    assert setup.append_log(state, RUN_LOG, run_df, AS_OF) == 1
    [(run_id, *rest)] = collect_sorted_tuples(state.read(RUN_LOG))
    assert run_id and rest == ["T", "verify", AS_OF, None, None, None, 0, False]
    with pytest.raises(ValueError, match="lack task_kind"):
        setup.append_log(state, RUN_LOG, run_df.drop("task_kind"), AS_OF)


def test_failed_replace_preserves_existing_rows(spark, state):
    state.append(SEEN_PKS, seen_keys(spark, "old"))
    with pytest.raises(Exception, match="must not be null"):
        state.replace(SEEN_PKS, lambda _: seen_keys(spark, "new", None).repartition(2))
    state.versions(SEEN_PKS).draft().append(seen_keys(spark, "never committed"))
    assert collect_sorted_tuples(state.read(SEEN_PKS), "pk_value") == [("old",)]
    assert state.versions(SEEN_PKS).superseded() == []

    state.replace(
        SEEN_PKS, lambda df: df.select(SEEN_PKS.columns).union(seen_keys(spark, "new"))
    )
    assert collect_sorted_tuples(state.read(SEEN_PKS), "pk_value") == [
        ("new",),
        ("old",),
    ]
    # The initial version and the two uncommitted drafts are now superseded.
    superseded = state.versions(SEEN_PKS).superseded()
    active_files = state.read(SEEN_PKS).inputFiles()
    assert len(superseded) == 3
    assert not any(
        version.path in file for version in superseded for file in active_files
    )


def test_expiration_removes_only_own_versions_after_grace_period(spark, state):
    versions = state.versions(SEEN_PKS)
    foreign_version = versions.folder / "version=000000000001-of-another-process"
    foreign_version.create()
    versions.commit(foreign_version)
    for key in "ab":
        state.replace(SEEN_PKS, lambda _, key=key: seen_keys(spark, key))
    assert maintenance.expire_versions(state) == [] and len(versions.superseded()) == 3
    assert maintenance.expire_versions(state, timedelta(0)) == [foreign_version.path]
    assert versions.superseded() == [foreign_version]
    assert collect_sorted_tuples(state.read(SEEN_PKS), "pk_value") == [("b",)]


def test_replace_fails_on_concurrent_replace(spark, state):
    def replace_concurrently(df):
        state.replace(SEEN_PKS, lambda _: seen_keys(spark, "newer"))
        return df

    with pytest.raises(RuntimeError, match="another job"):
        state.replace(SEEN_PKS, replace_concurrently)
    assert collect_sorted_tuples(state.read(SEEN_PKS), "pk_value") == [("newer",)]


def test_replace_fails_on_concurrent_append(spark, state):
    def append_concurrently(df):
        state.append(SEEN_PKS, seen_keys(spark, "appended"))
        return df.distinct()

    with pytest.raises(RuntimeError, match="another job"):
        state.replace(SEEN_PKS, append_concurrently)
    assert collect_sorted_tuples(state.read(SEEN_PKS), "pk_value") == [("appended",)]


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = Path(
        new_work_folder(spark, "any").path.removeprefix("file:")
    ).parent
    with scratch_space(spark) as materialize:
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert scratch_file.exists() and scratch_file.resolve().is_relative_to(
            checkpoint_dir.resolve()
        )
    assert checkpoint_dir.exists() and not scratch_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "any")


def test_register_views_replaces_existing_views(spark, export):
    register_views(export.read, AS_OF)
    assert spark.table("lag_breaches").columns == CHANGE_LOG.columns[1:]
    assert spark.table("lag_breaches").count() > 0
    register_views(export.read, AS_OF + timedelta(days=9))
    assert spark.table("lag_breaches").count() == 0


def test_pruning_is_idempotent_and_does_not_affect_poll_results(export, awkward):
    state = export.working_copy()
    maintenance.prune_seen_keys(export.located(), state, AS_OF)
    first_result = collect_sorted_tuples(state.read(SEEN_PKS))
    maintenance.prune_seen_keys(export.located(), state, AS_OF)
    assert collect_sorted_tuples(state.read(SEEN_PKS)) == first_result
    assert len(first_result) < export.read(SEEN_PKS).count()
    poll_cycle(export.located(), state, AS_OF)
    assert_tables_equal(
        state.read(CHANGE_LOG, inherited=False).toArrow(),
        awkward.sql(jobs_sql.POLL_CYCLE),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.compact_change_log, CHANGE_LOG),
        (maintenance.rebuild_marks, WATERMARK_STATE),
    ],
    ids=["compaction", "marks"],
)
def test_maintenance_job_is_idempotent(export, job, table):
    state = export.working_copy()
    job(state, AS_OF)
    first_result = collect_sorted_tuples(state.read(table))
    job(state, AS_OF)
    assert (
        collect_sorted_tuples(state.read(table))
        == first_result
        != collect_sorted_tuples(export.read(table))
    )


def test_time_zone_repair_updates_only_skewed_durations(export):
    state = export.working_copy()
    report_df = maintenance.repair_zone_skew(state)
    repaired_counts = dict(report_df.groupBy("log_name").sum("rows_repaired").collect())
    for log in (CHANGE_LOG, HEARTBEAT_LOG):
        _, duration_col = upkeep.DURATION_COLUMNS_BY_LOG[log]
        before_df = export.read(log)
        after_df = state.read(log)
        assert collect_sorted_tuples(
            after_df.drop(duration_col)
        ) == collect_sorted_tuples(before_df.drop(duration_col))
        assert after_df.exceptAll(before_df).count() == repaired_counts[log.name] > 0
        assert upkeep.zone_skew(after_df, log).isEmpty()


def test_retention_counts_each_event_once_across_tiers(spark, state):
    def make_event(n, days_ago):
        timestamp = AS_OF - timedelta(days=days_ago, minutes=n)
        return f"{n}-{days_ago}", "T", "U", "1", timestamp, "U", timestamp, 10

    events = [
        make_event(n, days_ago) for days_ago in (1, 40, 80, 100, 360) for n in (1, 2)
    ]
    state.append(CHANGE_LOG, create_df(spark, CHANGE_LOG.schema, events))

    def retain_and_summarize(as_of):
        maintenance.apply_retention(state, as_of)
        maintenance.compact_change_log(state, as_of)
        by_tier = maintenance.read_retained_history(state).groupBy("tier")
        return collect_sorted_tuples(
            by_tier.agg(F.count("*"), F.sum("event_count"), F.sum("sum_latency_sec"))
        )

    expected = [("daily", 2, 4, 40), ("detail", 2, 2, 20), ("hourly", 2, 4, 40)]
    assert retain_and_summarize(AS_OF) == retain_and_summarize(AS_OF) == expected
    assert retain_and_summarize(AS_OF + timedelta(days=30)) == [
        ("daily", 2, 4, 40),
        ("hourly", 2, 4, 40),
    ]
    with pytest.raises(ValueError, match="already lost their detail"):
        maintenance.apply_retention(state, AS_OF)


def test_maintenance_counts_duplicates_and_backfills_once_despite_compaction(
    spark, state
):
    def append_and_count(*days_ago):
        timestamps = [AS_OF - timedelta(days=days) for days in days_ago]
        events = [
            (str(n), "T", "U", "1", ts, "U", ts, 5) for n, ts in enumerate(timestamps)
        ]
        state.append(CHANGE_LOG, create_df(spark, CHANGE_LOG.schema, events))
        maintenance.maintain([], state, AS_OF, grace=timedelta(0))
        keys_df = summaries.changed_keys(
            maintenance.read_daily_summaries(state, "keys")
        )
        latency_df = summaries.monthly_latency(
            maintenance.read_daily_summaries(state, "latency")
        )
        total_dfs = [
            maintenance.read_retained_history(state).agg(F.sum("event_count")),
            keys_df.agg(F.sum("event_count")),
            latency_df.where("target_table = '*'").agg(F.sum("latency_count")),
            state.read(CHANGE_LOG).agg(F.count("*")),
        ]
        return [df.first()[0] for df in total_dfs]

    assert append_and_count(90, 1, 1) == [3, 3, 3, 1]
    assert append_and_count(5, 40, 40, 90) == append_and_count() == [7, 7, 7, 2]


def test_only_one_concurrent_commit_succeeds(state):
    versions = state.versions(SEEN_PKS)
    committed, errors = try_parallel_map(
        versions.commit, [versions.draft() for _ in range(12)]
    )
    assert list(committed) == [versions.latest()]
    assert all("another job" in error for error in errors.values())


def test_latest_version_lookup_needs_few_existence_checks(folder, monkeypatch):
    versions = VersionedFolder(folder)
    exists_calls = []
    original_exists = Folder.exists
    Path(versions.commits.path).mkdir()
    for number in range(5000):
        Path(versions.commits.path, f"{number:012d}").write_text(
            f'{{"folder": "v{number}"}}'
        )
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda self: exists_calls.append(self) or original_exists(self),
    )
    monkeypatch.delattr(Folder, "names")
    assert versions.latest().name == "v4999" and len(exists_calls) < 30


def test_lease_renews_while_held_and_expires_after_job_dies(folder, monkeypatch):
    monkeypatch.setattr(leases, "LEASE_SECONDS", 4.0)
    expires_at = time.time() + 1
    # Simulate the lease file left by a killed job.
    folder.publish(f"{int(expires_at * 1000) + 1}-killed-0", b"")
    with leases.Lease(folder) as lease:
        assert time.time() >= expires_at
        time.sleep(4.5)
        lease.check()
    assert len(list(folder.names())) == 1


def test_write_is_rejected_after_lease_expires(spark, state, monkeypatch):
    with state.turn() as leased_state:
        monkeypatch.setattr(
            leases, "time", SimpleNamespace(time=lambda: time.time() + 3600)
        )
        with pytest.raises(leases.LeaseLostError):
            leased_state.append(SEEN_PKS, seen_keys(spark, "late"))
    assert state.read(SEEN_PKS).isEmpty()


def test_load_appends_to_non_empty_table_and_recovers_from_crash(
    state, export, monkeypatch
):
    def crash_before_load_marker(
        folder, name, content, original_publish=Folder.publish
    ):
        if folder.name == "loads":
            raise OSError("made-up crash")
        original_publish(folder, name, content)

    setup.verify_access(export.located(), state, AS_OF)
    exported_dfs = {RUN_LOG: export.read(RUN_LOG)}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "publish", crash_before_load_marker)
        setup.load_state(state, exported_dfs, AS_OF)
    setup.load_state(state, exported_dfs, AS_OF)
    assert state.read(RUN_LOG).count() == exported_dfs[RUN_LOG].count() + 1


def test_verify_access_detects_corrupt_parquet_pages(state, export, tmp_path):
    [spec] = export.located([APP_SKILLS])
    original_bytes = Path(spec.location).read_bytes()
    corrupt_path = tmp_path / "damaged.parquet"
    # Deliberately corrupt the key column's first page, leaving the footer intact.
    corrupt_path.write_bytes(original_bytes[:4] + b"\xff" * 200 + original_bytes[204:])
    checks_df = setup.verify_access(
        [replace(spec, location=str(corrupt_path))], state, AS_OF
    )
    assert collect_sorted_tuples(checks_df.where("NOT passed"), "table_name") == [
        ("APP_SKILLS",)
    ]


def test_live_views_reflect_polls_compaction_and_clock_changes(spark, export):
    state = export.working_copy()
    notebook_state = StateStore(spark.newSession(), state.folder.path)
    view_names = publish_live_views(notebook_state)
    set_clock(notebook_state.spark, AS_OF)

    def assert_views_up_to_date():
        assert register_views(state.read, AS_OF) == view_names
        for name in view_names:
            assert_tables_equal(
                notebook_state.spark.table(name).toArrow(),
                spark.table(name).toArrow(),
                name,
            )

    poll_cycle(export.located(), state, AS_OF)
    assert_views_up_to_date()
    maintenance.compact_change_log(state, AS_OF)
    maintenance.compact_small_files(state)
    assert_views_up_to_date()
    set_clock(notebook_state.spark, None)
    ages = [timedelta(hours=hours) for hours in (23, 25)]
    events = [
        ("", "T", "U", str(age.days), None, "U", utc_now() - age, 9999) for age in ages
    ]
    state.append(CHANGE_LOG, create_df(spark, CHANGE_LOG.schema, events))
    assert collect_sorted_tuples(
        notebook_state.spark.table("lag_breaches"), "row_pk"
    ) == [("0",)]


def test_swap_loads_full_replicas_and_keeps_old_replica_on_source_failure(
    state, export
):
    valid_spec, failing_spec = export.with_replicas()[2:]
    specs = [
        valid_spec,
        replace(failing_spec, location=f"{failing_spec.location}.gone"),
    ]
    for _ in range(2):
        results_df = replica.swap_replicas(specs, state, AS_OF)
        assert collect_sorted_tuples(
            results_df.where("error_msg IS NOT NULL"), "target_table"
        ) == [(failing_spec.name,)]
        new_replica_df = replica.replica_in_force(valid_spec, state)
        expected_df = export.source(valid_spec).withColumn(
            "loaded_at", timestamp_ntz_literal(AS_OF)
        )
        assert_tables_equal(
            new_replica_df.toArrow(),
            expected_df.select(export.replica().columns).toArrow(),
        )
    old_replica_df = replica.replica_in_force(failing_spec, state)
    assert collect_sorted_tuples(old_replica_df) == collect_sorted_tuples(
        Folder(state.spark, failing_spec.replica).read()
    )


def test_invalid_export_rows_are_quarantined_unchanged(export, folder):
    result = replica.load_export(export.replica(), REQ_NOTES, folder)
    assert set(collect_sorted_tuples(result.accepted, "outcome")) == {("accepted",)}
    assert set(collect_sorted_tuples(result.quarantined, "outcome")) == {
        ("bad_stamp",),
        ("null_key",),
    }
    combined_df = result.accepted.union(result.quarantined).drop("stamp_utc", "outcome")
    assert collect_sorted_tuples(combined_df) == collect_sorted_tuples(export.replica())


def test_replica_refresh_is_idempotent(export, folder):
    def refresh(replica_df):
        source_df = export.source(REQ_NOTES)
        changes_df = export.read(CHANGE_LOG)
        return replica.refresh_replica(
            source_df, replica_df, changes_df, REQ_NOTES, REPLICA_CONTENT, folder
        )

    refreshed_df = refresh(export.replica())
    assert collect_sorted_tuples(
        refresh(refreshed_df).drop("action")
    ) == collect_sorted_tuples(refreshed_df.drop("action"))
