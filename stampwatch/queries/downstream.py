"""Queries for downstream replica drift and per-table refresh strategies."""

from pyspark.sql import DataFrame, SparkSession

from stampwatch.frames import union_by_name
from stampwatch.model import CHANGE_LOG, HEARTBEAT_LOG
from stampwatch.operators import clusters, co_refresh, replica, strategy
from stampwatch.plans.replica import (
    load_export,
    reconcile_replicas,
    refresh_replica,
    swap_replicas,
)
from stampwatch.queries.dataset import (
    AS_OF,
    REPLICA_CONTENT,
    REQ_NOTES,
    ExportedDataset,
)
from stampwatch.state.folders import new_work_folder


def load_replica_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the replica export, normalizing timestamps to UTC and quarantining invalid rows."""
    export_df = ExportedDataset(spark, data_dir).replica()
    loaded_dfs = load_export(
        export_df, REQ_NOTES, new_work_folder(spark, "replica-export")
    )
    return union_by_name(loaded_dfs).selectExpr(
        "noteid", "loaded_at", "lastupdateddate AS stamp_text", "stamp_utc", "outcome"
    )


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replica's missing, extra and outdated keys, and measure its replication lag."""
    dataset = ExportedDataset(spark, data_dir)
    return replica.replica_drift(
        dataset.source(REQ_NOTES), dataset.replica(), REQ_NOTES
    )


def replica_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge logged changes into the replica and flag rows that still differ from the source."""
    dataset = ExportedDataset(spark, data_dir)
    merged_df = refresh_replica(
        *_read_refresh_inputs(dataset), new_work_folder(spark, "replica")
    )
    return merged_df.select("noteid", "reqid", "notetext", "action", "in_sync")


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source/replica differences by key, and whether applying the change log would fix each."""
    dataset = ExportedDataset(spark, data_dir)
    return reconcile_replicas(dataset.with_replicas(), dataset.working_copy())


def replica_atomic_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every replica from its source and report row counts and keys added or removed."""
    dataset = ExportedDataset(spark, data_dir)
    return swap_replicas(dataset.with_replicas(), dataset.working_copy(), AS_OF).drop(
        "error_msg"
    )


def refresh_strategy_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's size, with its refresh count and churn over the last seven days."""
    return strategy.refresh_strategy_inputs(
        *_read_logs(ExportedDataset(spark, data_dir)), AS_OF
    )


def refresh_bucket_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each table's refresh strategy from its size, refresh cycle, churn and replica drift."""
    dataset = ExportedDataset(spark, data_dir)
    drift_ratios = strategy.compute_drift_ratios(
        replica.plan_refresh(*_read_refresh_inputs(dataset)), REQ_NOTES
    )
    return strategy.choose_refresh_strategy(*_read_logs(dataset), AS_OF, drift_ratios)


def refresh_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the tables into three groups by size, refresh rate and change volume."""
    return clusters.refresh_profile_clusters(
        *_read_logs(ExportedDataset(spark, data_dir))
    )


def co_refresh_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tables that are refreshed by the same upstream load."""
    return co_refresh.co_refresh_groups(
        ExportedDataset(spark, data_dir).read(HEARTBEAT_LOG)
    )


def _read_logs(dataset: ExportedDataset) -> tuple[DataFrame, DataFrame]:
    return dataset.read(HEARTBEAT_LOG), dataset.read(CHANGE_LOG)


def _read_refresh_inputs(dataset: ExportedDataset) -> tuple:
    source_df = dataset.source(REQ_NOTES)
    change_log_df = dataset.read(CHANGE_LOG)
    return source_df, dataset.replica(), change_log_df, REQ_NOTES, REPLICA_CONTENT
