"""Fit latency limits per table and time of day, as an alternative to one fixed threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.functions.times import in_business_hours, local_hour, seconds_between
from stampwatch.model import BUSINESS_TIMEZONE
from stampwatch.operators.joins import lookup_join

SEGMENT_COLUMNS = ["target_table", "business", "change_type", "hour"]


def _with_segment_columns(changes: DataFrame, timezone: str) -> DataFrame:
    """Keep events with a source timestamp, add segment columns and recompute their latency."""
    return changes.where(F.isnotnull("source_lastupdateddate")).withColumns(
        {
            "business": in_business_hours("observed_at", timezone),
            "hour": local_hour("observed_at", timezone),
            "latency_sec": seconds_between("source_lastupdateddate", "observed_at"),
        }
    )


def fit_latency_limits(
    changes: DataFrame,
    quantile: float = 0.95,
    timezone: str = BUSINESS_TIMEZONE,
    min_events: int = 200,
    min_days: int = 20,
) -> DataFrame:
    """Compute the latency percentile overall and for each segment with enough data.

    A segment at `depth` n groups events by the first n `SEGMENT_COLUMNS`; the rest are null.
    It needs `min_events` events to get its own limit. Because events from one load share their
    latency, they must also cover `min_days` distinct days, of which at most 64 can be counted.

    Latencies are grouped into buckets about 0.5% wide, each represented by its maximum. This
    leaves at most a few thousand values per segment and, unlike a sketch, is deterministic.
    """
    latency = F.col("latency_sec")
    group_keys = ["depth", *SEGMENT_COLUMNS]
    bucket = (
        (F.signum(latency) * F.floor(200 * F.log1p(F.abs(latency))))
        .cast("int")
        .alias("band")
    )
    rollup_columns = {
        name: F.when(F.col("depth") > i, F.col(name))
        for i, name in enumerate(SEGMENT_COLUMNS)
    }
    # A bitmap of days modulo 64 is mergeable and never overcounts.
    day_bit = F.expr("shiftleft(1L, pmod(unix_date(to_date(observed_at)), 64))")
    sample_aggs = [F.sum("events").alias("events"), F.bit_or("days").alias("days")]
    has_enough_data = (F.col("events") >= min_events) & (
        F.bit_count("days") >= min_days
    )
    return (
        _with_segment_columns(changes, timezone)
        .withColumns({"events": F.lit(1), "days": day_bit})
        .groupBy(bucket, *SEGMENT_COLUMNS)
        .agg(F.max(latency).alias("latency_sec"), *sample_aggs)
        .withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(len(SEGMENT_COLUMNS))))
        )
        .withColumns(rollup_columns)
        .groupBy("band", *group_keys)
        .agg(F.max(latency).alias("latency_sec"), *sample_aggs)
        .groupBy(*group_keys)
        .agg(
            F.percentile(latency, quantile, F.col("events")).alias("limit_sec"),
            *sample_aggs,
        )
        .where((F.col("depth") == 0) | has_enough_data)
        .drop("days")
    )


def flag_unusual_latency(
    changes: DataFrame, limits: DataFrame, timezone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Flag whether each event's latency exceeds the limit of its most specific segment.

    Events without a source timestamp are dropped. The result is empty if `limits` is empty.
    """
    events = _with_segment_columns(changes, timezone)
    limit_count = limits.count()
    depths = range(len(SEGMENT_COLUMNS), 0, -1)
    for depth in depths:
        depth_limits = limits.where(F.col("depth") == depth)
        depth_limits = depth_limits.select(
            *SEGMENT_COLUMNS[:depth], F.col("limit_sec").alias(f"limit_{depth}")
        )
        events = lookup_join(
            events,
            depth_limits,
            SEGMENT_COLUMNS[:depth],
            "change_id",
            "left",
            limit_count,
        )
    global_limit = limits.where("depth = 0").select("limit_sec").scalar()
    limit = F.coalesce(*[f"limit_{depth}" for depth in depths], global_limit)
    return (
        events.select(
            "change_id", "target_table", "latency_sec", limit.alias("limit_sec")
        )
        .where(F.isnotnull("limit_sec"))
        .withColumn("unusual", F.col("latency_sec") > F.col("limit_sec"))
    )
