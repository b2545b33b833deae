"""Queries for table staleness and refresh cadence."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stampwatch.functions.times import DAY, WEEK
from stampwatch.model import HEARTBEAT_LOG
from stampwatch.operators import cadence, freshness
from stampwatch.plans.learning import backtest_cycle_model
from stampwatch.plans.trailing import read_trailing_heartbeats
from stampwatch.queries.dataset import AS_OF, ExportedDataset
from stampwatch.state.folders import new_work_folder


def _read_heartbeat_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportedDataset(spark, data_dir).read(HEARTBEAT_LOG)


def _read_recent_heartbeats(
    spark: SparkSession, data_dir: str, lookback: timedelta, cycles: bool
) -> DataFrame:
    return read_trailing_heartbeats(
        ExportedDataset(spark, data_dir).read, AS_OF - lookback, cycles
    )


def current_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's freshness as of its latest heartbeat."""
    return freshness.current_freshness(_read_heartbeat_log(spark, data_dir))


def stalest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tables by staleness, stalest first."""
    return freshness.stalest_tables(_read_heartbeat_log(spark, data_dir))


def heartbeat_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's heartbeat count and the time range covered."""
    return freshness.heartbeat_coverage(_read_heartbeat_log(spark, data_dir))


def source_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a table was polled but remained over 30 minutes stale."""
    return freshness.source_stalls(_read_heartbeat_log(spark, data_dir))


def source_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heartbeats where a table was emptied, shrank sharply or its max timestamp decreased."""
    return freshness.source_regressions(_read_heartbeat_log(spark, data_dir))


def cdc_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed refresh (tick), with the time since the previous poll."""
    return cadence.cdc_ticks(_read_heartbeat_log(spark, data_dir))


def cdc_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed refresh, with the time since the previous refresh."""
    return cadence.cdc_cycles(cdc_ticks(spark, data_dir)).select(
        "heartbeat_id",
        "target_table",
        "tick_observed_at",
        "prev_tick_observed_at",
        "cycle_sec",
    )


def cdc_interval_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's tick intervals over the last 24 hours."""
    return cadence.cdc_interval_by_table(
        _read_recent_heartbeats(spark, data_dir, DAY, cycles=False), AS_OF
    )


def cdc_interval_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's tick intervals over the last seven days, by hour (New York time)."""
    return cadence.cdc_interval_by_hour(
        _read_recent_heartbeats(spark, data_dir, WEEK, cycles=False), AS_OF
    )


def cdc_cycle_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's refresh cycles over the last 24 hours."""
    heartbeats_df = _read_recent_heartbeats(spark, data_dir, DAY, cycles=True)
    return cadence.cdc_interval_by_table(heartbeats_df, AS_OF, measure="cycle_sec")


def cdc_cycle_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's refresh cycles over the last seven days, by hour (New York time)."""
    heartbeats_df = _read_recent_heartbeats(spark, data_dir, WEEK, cycles=True)
    return cadence.cdc_interval_by_hour(heartbeats_df, AS_OF, measure="cycle_sec")


def refresh_cycle_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each table's refresh cycles against the expected range of 3 to 15 minutes."""
    return cadence.refresh_cycle_distribution(_read_heartbeat_log(spark, data_dir))


def business_hours_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's last week of refresh cycles in and outside New York business hours."""
    return cadence.business_hours_slowdown(
        _read_recent_heartbeats(spark, data_dir, WEEK, cycles=True), AS_OF
    )


def adaptive_missed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 10-minute missed-window threshold with twice the table's median timestamp jump."""
    return cadence.adaptive_missed_windows(_read_heartbeat_log(spark, data_dir))


def publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's upstream latency, which more frequent polling cannot reduce."""
    return cadence.publish_delay(_read_heartbeat_log(spark, data_dir))


def poll_interval_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate added latency and missed refreshes when polling every 2, 5, 15 or 60 minutes."""
    return cadence.poll_interval_sizing(_read_heartbeat_log(spark, data_dir))


def cycle_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last day's cycles with predictions from a model trained on earlier cycles."""
    model_folder = new_work_folder(spark, "cycle-model")
    return backtest_cycle_model(
        _read_heartbeat_log(spark, data_dir), AS_OF - DAY, model_folder
    )
