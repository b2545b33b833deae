"""Queries that run the setup, seed, poll and sweep jobs, including failure scenarios."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.model import (
    CHANGE_LOG,
    DELETE,
    HEARTBEAT_LOG,
    INSERT,
    OK,
    PK_SNAPSHOT,
    RUN_LOG,
    SEEN_PKS,
    STATE_TABLES,
    UPDATE,
    WATERMARK_STATE,
)
from stampwatch.operators.detection import (
    is_silent_delete,
    select_stored_keys,
    aggregate_unmatched,
)
from stampwatch.operators.heartbeats import lookup_watermark, build_poll_schedule
from stampwatch.plans import poll, replay, setup, sweep, views
from stampwatch.plans.runs import WriteStep, stop_after
from stampwatch.plans.seed import seed
from stampwatch.queries.dataset import (
    APP_SKILLS,
    AS_OF,
    REQ,
    SWEPT_TABLES,
    WATCH_LIST,
    ExportedDataset,
)
from stampwatch.session import parallel_map
from stampwatch.sources.watch_list import WatchList, is_watched
from stampwatch.state.folders import new_work_folder
from stampwatch.state.store import StateStore

_EVENT_COUNTS = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}


def setup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize and load the state twice to check idempotency, then describe its tables."""
    dataset = ExportedDataset(spark, data_dir)
    folder = new_work_folder(spark, "state")
    exported_tables = {table: dataset.read(table) for table in STATE_TABLES}
    for _ in range(2):
        state = setup.init_state(spark, folder.path)
        setup.load_state(state, exported_tables, AS_OF)
    return setup.describe_state(state)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven reporting views and query each for its row and table counts."""
    return union_by_name(
        spark.sql(
            f"SELECT '{name}' AS view_name, count(*) AS row_count,"
            f" count(DISTINCT target_table) AS table_count FROM {name}"
        )
        for name in views.register_views(ExportedDataset(spark, data_dir).read, AS_OF)
    )


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness, coverage, change volume, run health and recent runs."""
    return views.status_report(ExportedDataset(spark, data_dir).read, AS_OF)


def verify_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check access to the source and log tables, including a deliberately missing source."""
    dataset = ExportedDataset(spark, data_dir)
    specs = dataset.located([*WATCH_LIST, replace(APP_SKILLS, name="MISSING_SOURCE")])
    return setup.verify_access(specs, dataset.working_copy(), AS_OF)


def seed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty state and return its seen keys with their watermark and snapshot flag."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.empty_state()
    seed(dataset.located(), state, AS_OF)
    join_keys = ["pk_value", "target_table"]
    seen_keys = state.read(SEEN_PKS).join(state.read(PK_SNAPSHOT), join_keys, "left")
    return _with_watermarks(
        seen_keys.select(
            *SEEN_PKS.columns, F.isnotnull("snapshot_at").alias("in_snapshot")
        ),
        state,
    )


def reseed_existing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reseed an existing state (e.g. after extending the watch list) and report what was added."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.working_copy()
    seed(dataset.located(), state, AS_OF)
    counts = _count_rows_per_table(
        WATCH_LIST,
        keys_added=state.read(SEEN_PKS, inherited=False),
        seen_keys=select_stored_keys(state.read(SEEN_PKS), WATCH_LIST).distinct(),
        snapshot_keys=state.read(PK_SNAPSHOT),
        mark_created=state.read(WATERMARK_STATE, inherited=False),
    )
    summary = counts.withColumns(
        {
            "snapshot_keys": F.when(is_watched(SWEPT_TABLES), F.col("snapshot_keys")),
            "mark_created": F.col("mark_created") > 0,
        }
    )
    return _with_watermarks(summary, state)


def poll_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one poll cycle and return the change events it logged."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.working_copy()
    poll.poll_cycle(dataset.located(), state, AS_OF)
    return state.read(CHANGE_LOG, inherited=False)


def snapshot_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one snapshot sweep and return the delete events it logged."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.working_copy()
    sweep.snapshot_sweep(dataset.located(), state, AS_OF)
    return state.read(CHANGE_LOG, inherited=False)


def cold_start_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an empty state and summarize the first poll: all flagged changes, but no inserts."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.empty_state()
    seed(dataset.located(), state, AS_OF - timedelta(minutes=1))
    poll.poll_cycle(dataset.located(), state, AS_OF)
    return _with_watermarks(_summarize_stored_polls(state), state).select(
        "target_table",
        "status",
        *_EVENT_COUNTS,
        "row_count",
        "mark",
        "possible_missed_window",
    )


def poll_with_failed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll with APP_SKILLS unreadable and return each table's finished run and watermark."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.working_copy()
    missing_path = (state.folder / "unreachable").path
    specs = [
        replace(spec, location=missing_path) if spec.name == APP_SKILLS.name else spec
        for spec in dataset.located()
    ]
    poll.poll_cycle(specs, state, AS_OF)
    runs = state.read(RUN_LOG, inherited=False)
    return _with_watermarks(
        runs.drop("run_id", "task_kind", "started_at", "finished_at"), state
    )


def poll_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a poll between its event and key writes, rerun it, and count all rows added."""
    dataset = ExportedDataset(spark, data_dir)
    interrupted_state = dataset.working_copy()
    stop_after(
        WriteStep.EVENTS, poll.poll_steps(dataset.located(), interrupted_state, AS_OF)
    )
    state = StateStore(spark, interrupted_state.folder.path)
    poll.poll_cycle(dataset.located(), state, AS_OF)
    events = state.read(CHANGE_LOG, inherited=False)
    is_insert = F.col("change_type") == INSERT
    counts = _count_rows_per_table(
        WATCH_LIST,
        keys_added=state.read(SEEN_PKS, inherited=False),
        inserts_added=events.where(is_insert),
        flagged_added=events.where(~is_insert),
    )
    return _with_watermarks(counts, state)


def concurrent_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two polls and a sweep concurrently on the same state and count all rows added."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.working_copy()
    specs = dataset.located()
    jobs = [poll.poll_cycle, poll.poll_cycle, sweep.snapshot_sweep]
    parallel_map(
        lambda job: job(specs, StateStore(spark, state.folder.path), AS_OF), jobs
    )
    events = state.read(CHANGE_LOG, inherited=False)
    is_insert = F.col("change_type") == INSERT
    return _count_rows_per_table(
        WATCH_LIST,
        keys_added=state.read(SEEN_PKS, inherited=False),
        inserts_added=events.where(is_insert),
        flagged_added=events.where(~is_insert & ~is_silent_delete()),
        vanished_added=events.where(is_silent_delete()),
        ok_runs=state.read(RUN_LOG, inherited=False).where(F.col("status") == OK),
    )


def sweep_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a sweep before its snapshot is committed, rerun it, and count deletes and keys."""
    dataset = ExportedDataset(spark, data_dir)
    interrupted_state = dataset.working_copy()
    stop_after(
        WriteStep.SILENT_DELETES,
        sweep.sweep_steps(dataset.located(), interrupted_state, AS_OF),
    )
    state = StateStore(spark, interrupted_state.folder.path)
    old_keys = select_stored_keys(state.read(PK_SNAPSHOT), SWEPT_TABLES)
    sweep.snapshot_sweep(dataset.located(), state, AS_OF)
    new_keys = select_stored_keys(state.read(PK_SNAPSHOT), SWEPT_TABLES)
    return _count_rows_per_table(
        SWEPT_TABLES,
        deletes_added=state.read(CHANGE_LOG, inherited=False),
        snapshot_keys=new_keys,
        keys_new=aggregate_unmatched(new_keys, old_keys),
    )


def replay_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the REQ table's polls from archived captures and return one row per poll."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.empty_state()
    replay.replay_captures(dataset.captures(), replace(REQ, sweep=False), state)
    return _summarize_stored_polls(state).drop("target_table", "status")


def _with_watermarks(df: DataFrame, state: StateStore) -> DataFrame:
    return lookup_watermark(df, state.read(WATERMARK_STATE), WATCH_LIST)


def _count_rows_per_table(specs: WatchList, **named_dfs: DataFrame) -> DataFrame:
    """Count rows per table in `specs`, with one count column for each named DataFrame."""
    tagged_dfs = [
        df.select("target_table", F.lit(True).alias(name))
        for name, df in named_dfs.items()
    ]
    return (
        union_by_name(
            [*tagged_dfs, build_poll_schedule(tagged_dfs[0].sparkSession, specs, AS_OF)]
        )
        .where(is_watched(specs))
        .groupBy("target_table")
        .agg(*[F.count(name).alias(name) for name in named_dfs])
    )


def _summarize_stored_polls(state: StateStore) -> DataFrame:
    """Return heartbeat metrics, run status and event counts by type for each table and poll."""
    runs = state.read(RUN_LOG).withColumnRenamed("started_at", "observed_at")
    metric_cols = [
        "status",
        "row_count",
        "max_source_ts",
        "staleness_sec",
        "possible_missed_window",
    ]
    change_type = F.col("change_type")
    counts = [
        F.count_if(change_type == value).alias(name)
        for name, value in _EVENT_COUNTS.items()
    ]
    return (
        union_by_name([state.read(HEARTBEAT_LOG), runs, state.read(CHANGE_LOG)])
        .groupBy("target_table", "observed_at")
        .agg(
            *[F.first(name, ignorenulls=True).alias(name) for name in metric_cols],
            *counts,
        )
    )
