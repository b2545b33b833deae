"""Read-only queries for the individual poll stages and the changes they fail to detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwatch.model import CHANGE_LOG, SEEN_PKS, WATERMARK_STATE
from stampwatch.operators import (
    blind_spots,
    captures,
    detection,
    heartbeats,
    history,
    latency,
)
from stampwatch.plans import learning, preview
from stampwatch.queries.dataset import (
    ACTIVITY_FACT,
    AS_OF,
    FACT_TABLES,
    REQ,
    STATUS_TABLES,
    SWEPT_TABLES,
    WATCH_LIST,
    ExportedDataset,
)
from stampwatch.state.folders import new_work_folder


def scan_watch_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all monitored sources into one DataFrame of table, key, timestamp and CDC status."""
    return ExportedDataset(spark, data_dir).scan()


def source_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a heartbeat per source, flagging timestamps that jumped far past the watermark."""
    dataset = ExportedDataset(spark, data_dir)
    poll_schedule = heartbeats.build_poll_schedule(spark, WATCH_LIST, AS_OF)
    heartbeats_df = heartbeats.compute_heartbeats(
        dataset.observe(), WATCH_LIST, poll_schedule
    )
    return heartbeats.lookup_watermark(
        heartbeats_df, dataset.read(WATERMARK_STATE), WATCH_LIST
    ).select(
        "target_table",
        "source_ts_column",
        "max_source_ts",
        "observed_at",
        "staleness_sec",
        "row_count",
        "cdc_i_count",
        "cdc_u_count",
        "cdc_d_count",
        F.col("mark").alias("prior_mark"),
        heartbeats.is_missed_window("max_source_ts", "mark").alias(
            "possible_missed_window"
        ),
    )


def since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the status tables that the next poll examines for inserts."""
    dataset = ExportedDataset(spark, data_dir)
    return detection.filter_insert_window(
        dataset.scan(STATUS_TABLES), STATUS_TABLES, dataset.marks(), AS_OF
    )


def event_time_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table rows in the next poll's insert window."""
    source_df = ExportedDataset(spark, data_dir).scan(FACT_TABLES)
    return detection.filter_insert_window(source_df, FACT_TABLES, {}, AS_OF)


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that every poll checks against the change log, as their CDC flag persists."""
    source_df = ExportedDataset(spark, data_dir).scan(STATUS_TABLES)
    return detection.filter_flagged_rows(
        source_df, detection.logged_flags(STATUS_TABLES)
    )


def detect_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inserts that the next poll logs for the status tables."""
    dataset = ExportedDataset(spark, data_dir)
    return preview.pending_inserts(
        dataset.scan(STATUS_TABLES), dataset.read, STATUS_TABLES, AS_OF
    )


def detect_fact_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts that the next poll will log for the fact tables."""
    dataset = ExportedDataset(spark, data_dir)
    return preview.pending_inserts(
        dataset.scan(FACT_TABLES), dataset.read, FACT_TABLES, AS_OF
    )


def accumulate_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that the next poll will add to the seen keys table."""
    dataset = ExportedDataset(spark, data_dir)
    candidates_df = detection.filter_insert_window(
        dataset.observe(), WATCH_LIST, dataset.marks(), AS_OF
    )
    seen_keys_df = detection.select_stored_keys(dataset.read(SEEN_PKS), WATCH_LIST)
    return detection.inserts_to_seen_keys(
        detection.detect_inserts(candidates_df, seen_keys_df, WATCH_LIST)
    )


def detect_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that the next poll will log."""
    dataset = ExportedDataset(spark, data_dir)
    source_df = dataset.observe(STATUS_TABLES)
    return detection.detect_updates(source_df, dataset.read(CHANGE_LOG), STATUS_TABLES)


def detect_flagged_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlogged flagged deletes of all status tables, also of those whose polls ignore them."""
    dataset = ExportedDataset(spark, data_dir)
    source_df = dataset.observe(STATUS_TABLES)
    change_log_df = dataset.read(CHANGE_LOG)
    return detection.detect_flagged_deletes(
        source_df, change_log_df, STATUS_TABLES
    ).drop("change_id")


def detect_silent_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hard deletes that the next sweep will log."""
    dataset = ExportedDataset(spark, data_dir)
    source_df = dataset.scan(SWEPT_TABLES)
    return preview.pending_silent_deletes(source_df, dataset.read, SWEPT_TABLES, AS_OF)


def seed_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys of the status tables that seeding again would hide from insert detection."""
    dataset = ExportedDataset(spark, data_dir)
    source_df = dataset.scan(STATUS_TABLES)
    return detection.seed_seen_keys(
        source_df, dataset.read(SEEN_PKS), STATUS_TABLES, AS_OF
    )


def seed_recent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table keys that reseeding would exclude from insert detection."""
    dataset = ExportedDataset(spark, data_dir)
    source_df = dataset.scan(FACT_TABLES)
    return detection.seed_seen_keys(
        source_df, dataset.read(SEEN_PKS), FACT_TABLES, AS_OF
    )


def detect_inserts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen keys with a persisted approximate filter of under four bytes per seen key."""
    dataset = ExportedDataset(spark, data_dir)
    filter_folder = new_work_folder(spark, "key-filter")
    seen_keys_df = dataset.read(SEEN_PKS)
    return learning.detect_inserts_approx(
        dataset.scan(), seen_keys_df, WATCH_LIST, AS_OF, filter_folder
    )


def pending_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and latency of changes the next poll and sweep will log per source."""
    dataset = ExportedDataset(spark, data_dir)
    events_df = preview.pending_events(dataset.scan(), dataset.read, WATCH_LIST, AS_OF)
    return latency.exact_change_volume(events_df)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts that no poll will log, as their timestamps are outside the insert window."""
    dataset = ExportedDataset(spark, data_dir)
    seen_keys_df = dataset.read(SEEN_PKS)
    return blind_spots.late_arrivals(
        dataset.scan(), seen_keys_df, WATCH_LIST, dataset.marks(), AS_OF
    )


def window_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows scanned and keys detected for insert windows from zero to one week."""
    dataset = ExportedDataset(spark, data_dir)
    seen_keys_df = dataset.read(SEEN_PKS)
    return blind_spots.window_sizing(
        dataset.scan(), seen_keys_df, WATCH_LIST, dataset.marks(), AS_OF
    )


def duplicate_key_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activities per day that are never logged because they duplicate an earlier key."""
    activities_df = ExportedDataset(spark, data_dir).source(ACTIVITY_FACT)
    return blind_spots.duplicate_key_losses(activities_df, ACTIVITY_FACT)


def delete_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unlogged deletes per status table, to help decide where to enable delete detection."""
    dataset = ExportedDataset(spark, data_dir)
    state_dfs = dataset.read(SEEN_PKS), dataset.read(CHANGE_LOG)
    return blind_spots.delete_coverage(
        dataset.scan(STATUS_TABLES), *state_dfs, STATUS_TABLES
    )


def zombie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of swept tables that were logged as deleted but are active in the source."""
    dataset = ExportedDataset(spark, data_dir)
    return history.zombie_rows(
        dataset.scan(SWEPT_TABLES), dataset.read(CHANGE_LOG), SWEPT_TABLES
    )


def detect_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job requests whose content changed between snapshots without a timestamp update."""
    return captures.detect_content_changes(
        ExportedDataset(spark, data_dir).captures(), REQ
    )


def capture_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job requests by transition type between consecutive snapshots."""
    return captures.capture_transitions(
        ExportedDataset(spark, data_dir).captures(), REQ
    )
