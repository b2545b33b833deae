"""Queries on change history, change volume and detection latency."""

from pyspark.sql import DataFrame, SparkSession

from stampwatch.functions.times import WEEK
from stampwatch.model import CHANGE_LOG, RUN_LOG
from stampwatch.operators import history, latency, summaries
from stampwatch.plans import learning
from stampwatch.plans.maintenance import update_daily_summaries
from stampwatch.queries.dataset import AS_OF, ExportedDataset
from stampwatch.state.folders import new_work_folder


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportedDataset(spark, data_dir).read(CHANGE_LOG)


def _build_daily_summaries(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return update_daily_summaries(ExportedDataset(spark, data_dir).working_copy(), kind)


def change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and latency for the last 24 hours, per table and change type."""
    return latency.change_volume(_read_change_log(spark, data_dir), AS_OF)


def lag_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes from the last 24 hours with latency over 30 minutes, highest first."""
    return latency.lag_breaches(_read_change_log(spark, data_dir), AS_OF)


def breach_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each latency breach to the poller or the upstream load."""
    dataset = ExportedDataset(spark, data_dir)
    return latency.breach_attribution(dataset.read(CHANGE_LOG), dataset.read(RUN_LOG))


def bulk_restamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upstream rebuilds that produced bulk updates with the same source timestamp."""
    return history.bulk_restamps(_read_change_log(spark, data_dir))


def key_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's insert time, change counts and latest known change."""
    return history.key_lifecycle(_read_change_log(spark, data_dir))


def hot_rows_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for more than 0.1% of all change log events."""
    return summaries.find_hot_keys(_read_change_log(spark, data_dir))


def changed_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed keys per day, week and month from stored daily summaries."""
    return summaries.changed_keys(_build_daily_summaries(spark, data_dir, "keys"))


def latency_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly latency percentiles from stored daily summaries."""
    return summaries.monthly_latency(_build_daily_summaries(spark, data_dir, "latency"))


def learned_latency_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the last week's events against latency limits learned from earlier events."""
    model_folder = new_work_folder(spark, "latency-limits")
    return learning.backtest_latency_limits(
        _read_change_log(spark, data_dir), AS_OF - WEEK, model_folder
    )
