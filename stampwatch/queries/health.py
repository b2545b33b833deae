"""Queries for poller health and state integrity."""

from pyspark.sql import DataFrame, SparkSession

from stampwatch.model import CHANGE_LOG, HEARTBEAT_LOG, RUN_LOG
from stampwatch.operators import audit, runs
from stampwatch.queries.dataset import AS_OF, ExportedDataset


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportedDataset(spark, data_dir).read(RUN_LOG)


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the last 24 hours of runs by table, task and status."""
    return runs.run_health(_read_run_log(spark, data_dir), AS_OF)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent runs, each with a one-line summary."""
    return runs.recent_runs(_read_run_log(spark, data_dir))


def latest_open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's latest run that is still RUNNING, and whether it was abandoned."""
    return runs.latest_open_runs(_read_run_log(spark, data_dir), AS_OF)


def explain_missed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each missed-window flag to either missed polls or a slow source."""
    return runs.explain_missed_windows(_read_run_log(spark, data_dir))


def error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's streaks of consecutive errors, and whether they are ongoing."""
    return runs.error_streaks(_read_run_log(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that started while an earlier run of the same task was in progress."""
    return runs.overlapping_runs(_read_run_log(spark, data_dir))


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each table's heartbeats, and whether its polls failed or never ran."""
    dataset = ExportedDataset(spark, data_dir)
    return runs.polling_gaps(dataset.read(HEARTBEAT_LOG), dataset.read(RUN_LOG), AS_OF)


def run_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs whose reported event count does not match the change log."""
    dataset = ExportedDataset(spark, data_dir)
    return audit.run_count_reconciliation(
        dataset.read(RUN_LOG), dataset.read(CHANGE_LOG)
    )


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's daily row count change with its logged inserts and hard deletes."""
    dataset = ExportedDataset(spark, data_dir)
    return audit.row_count_reconciliation(
        dataset.read(HEARTBEAT_LOG), dataset.read(CHANGE_LOG)
    )


def state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the state tables' key and cross-table constraints."""
    return audit.state_audit(ExportedDataset(spark, data_dir).read)
