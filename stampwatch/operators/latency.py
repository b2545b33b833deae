"""Compute change volume and observation latency metrics from the change log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.times import DAY, seconds_between
from stampwatch.model import SLA_BREACH_SEC, OK, POLL_GAP_SEC, POLL_TASK
from stampwatch.operators.detection import is_silent_delete
from stampwatch.operators.joins import salt
from stampwatch.operators.percentiles import p50_and_p95, ranked_percentile, with_ranks
from stampwatch.operators.sequences import (
    preceding_max,
    with_window_aggregates,
    filter_trailing_window,
)

LATENCY = "observation_latency_sec"
VOLUME_KEY = ["target_table", "change_type"]


def change_volume(
    changes: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Aggregate recent event counts and latency per table and change type.

    Percentiles are approximate. Silent deletes are counted but have no latency to aggregate.
    """
    recent_changes = filter_trailing_window(changes, "observed_at", as_of, lookback)
    return recent_changes.groupBy(*VOLUME_KEY).agg(
        F.count("*").alias("event_count"),
        F.avg(LATENCY).alias("avg_latency_sec"),
        *p50_and_p95(LATENCY, "latency_sec", exact=False),
        F.max(LATENCY).alias("max_latency_sec"),
    )


def exact_change_volume(changes: DataFrame) -> DataFrame:
    """Aggregate all events like `change_volume`, with exact percentiles and a `silent_count`."""
    histogram = changes.groupBy(
        *VOLUME_KEY, LATENCY, is_silent_delete().alias("silent")
    ).agg(F.count("*").alias("n"))
    ranked = with_ranks(histogram, VOLUME_KEY, LATENCY, band_width=2**16)
    return ranked.groupBy(*VOLUME_KEY).agg(
        F.sum("n").alias("event_count"),
        F.sum(F.when(F.col("silent"), F.col("n")).otherwise(0)).alias("silent_count"),
        F.expr(f"sum(double({LATENCY}) * n) / max(total)").alias("avg_latency_sec"),
        ranked_percentile(LATENCY, 0.5).alias("p50_latency_sec"),
        ranked_percentile(LATENCY, 0.95).alias("p95_latency_sec"),
        F.max(LATENCY).alias("max_latency_sec"),
    )


def filter_latency_breaches(
    changes: DataFrame, threshold_sec: int = SLA_BREACH_SEC
) -> DataFrame:
    """Return events of any age whose latency exceeds `threshold_sec`."""
    return changes.where(F.col(LATENCY) > threshold_sec)


def lag_breaches(
    changes: DataFrame,
    as_of: datetime,
    threshold_sec: int = SLA_BREACH_SEC,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Return recent events whose latency exceeds `threshold_sec`, highest latency first."""
    recent_changes = filter_trailing_window(changes, "observed_at", as_of, lookback)
    # A sort reads its input twice. Repartition so it rereads the few breaches, not the whole log.
    breaches = filter_latency_breaches(recent_changes, threshold_sec).repartition(
        "change_id"
    )
    return breaches.orderBy(F.desc(LATENCY), "change_id").drop("change_id")


def breach_attribution(
    changes: DataFrame,
    runs: DataFrame,
    threshold_sec: int = SLA_BREACH_SEC,
    gap_sec: int = POLL_GAP_SEC,
) -> DataFrame:
    """Attribute each latency breach to a cause.

    `blind_sec` is the time since the table's previous successful poll finished. The cause is
    `poller` if that gap exceeds `gap_sec` and the event would have been on time without it,
    `unknown` if there is no earlier successful poll, and `upstream` otherwise.
    """
    # One poll can write much of the log with the same `observed_at`, so salt the join against skew.
    join_keys = ["observed_at", "target_table", "salt"]
    breaches = filter_latency_breaches(changes, threshold_sec).withColumn(
        "salt", salt("change_id")
    )
    successful_polls = runs.where(
        (F.col("task_kind") == POLL_TASK)
        & (F.col("status") == OK)
        & F.isnotnull("finished_at")
    ).select("target_table", F.col("finished_at").alias("observed_at"), "finished_at")
    # Events have a null `finished_at`, so they sort before a poll that finished at the same time.
    timeline = with_window_aggregates(
        union_by_name([breaches.select(*join_keys).distinct(), successful_polls]),
        ["target_table"],
        ["observed_at", "finished_at"],
        prev_poll_at=preceding_max("finished_at"),
    )
    poll_gap = seconds_between("prev_poll_at", "observed_at")
    cause = (
        F.when(F.isnull("prev_poll_at"), "unknown")
        .when(
            (poll_gap > gap_sec) & (F.col(LATENCY) - poll_gap <= threshold_sec),
            "poller",
        )
        .otherwise("upstream")
    )
    return breaches.join(timeline, join_keys).select(
        "change_id",
        "target_table",
        "observed_at",
        LATENCY,
        "prev_poll_at",
        poll_gap.alias("blind_sec"),
        cause.alias("cause"),
    )
