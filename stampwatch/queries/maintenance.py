"""Queries that run the state compaction, retention and repair jobs on a working copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.model import CHANGE_LOG, SEEN_PKS
from stampwatch.plans import maintenance
from stampwatch.queries.dataset import AS_OF, ExportedDataset


def maintain_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full maintenance twice, then count summarized events and remaining rows per table."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.working_copy()
    for _ in range(2):
        maintenance.maintain(dataset.located(), state, AS_OF)
    metrics = {
        "summarised_events": (
            maintenance.read_daily_summaries(state, "keys"),
            "event_count",
        ),
        "tier_events": (maintenance.read_retained_history(state), "event_count"),
        "log_rows": (state.read(CHANGE_LOG), "1"),
        "seen_rows": (state.read(SEEN_PKS), "1"),
    }
    count_dfs = [
        df.selectExpr("target_table", f"{expr} {name}")
        for name, (df, expr) in metrics.items()
    ]
    by_table = union_by_name(
        [*count_dfs, dataset.read(SEEN_PKS).select("target_table")]
    ).groupBy("target_table")
    return by_table.agg(*[F.expr(f"nvl(sum({name}), 0) AS {name}") for name in metrics])


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each table's watermark from its latest heartbeat and return all watermarks."""
    return maintenance.rebuild_marks(
        ExportedDataset(spark, data_dir).working_copy(), AS_OF
    )


def retention_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain raw events for 30 days, hourly rollups up to 90 days and daily rollups up to 365."""
    state = ExportedDataset(spark, data_dir).working_copy()
    maintenance.apply_retention(state, AS_OF)
    return maintenance.read_retained_history(state)


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log compacted to the last 30 days plus events change detection needs."""
    state = ExportedDataset(spark, data_dir).working_copy()
    maintenance.compact_change_log(state, AS_OF)
    return state.read(CHANGE_LOG)


def prune_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate seen keys, drop fact keys outside the lookback window, and return the rest."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.working_copy()
    maintenance.prune_seen_keys(dataset.located(), state, AS_OF)
    return state.read(SEEN_PKS)


def zone_skew_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct latency and staleness values skewed by a non-UTC session and report the repairs."""
    return maintenance.repair_zone_skew(ExportedDataset(spark, data_dir).working_copy())
