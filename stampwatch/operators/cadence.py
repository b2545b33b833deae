"""Refresh cadence metrics for each table, derived from the heartbeat log.

A *tick* is an observed refresh: a heartbeat at which a table's max source timestamp increased.
Its *interval* is the time since the previous poll, which bounds the precision of the refresh time.
Its *cycle* is the time since the previous tick, which is the table's actual refresh period.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    WEEK,
    in_business_hours,
    local_hour,
    micros_between,
    seconds_between,
    timestamp_ntz_literal,
    to_whole_seconds,
)
from stampwatch.model import BUSINESS_TIMEZONE, MISSED_WINDOW_SEC, POLL_GAP_SEC
from stampwatch.operators.heartbeats import HEARTBEAT_ORDER
from stampwatch.operators.joins import salted_join
from stampwatch.operators.percentiles import p50_and_p95, ranked_percentile, with_ranks
from stampwatch.operators.sequences import (
    preceding_max,
    with_window_aggregates,
    with_previous_row,
)

TICK_ORDER = ["tick_observed_at", "heartbeat_id"]


def _get_heartbeat_transitions(
    heartbeats: DataFrame, gap_sec: int | None = None
) -> DataFrame:
    """Pair each tick, and each heartbeat after a gap over `gap_sec`, with the prior heartbeat."""
    is_tick = (F.col("max_source_ts") > F.col("previous.max_source_ts")).eqNullSafe(
        True
    )
    interval = seconds_between("previous.observed_at", "observed_at")
    transitions = with_previous_row(
        heartbeats.select("target_table", "max_source_ts", *HEARTBEAT_ORDER),
        ["target_table"],
        HEARTBEAT_ORDER,
        ["max_source_ts", "observed_at"],
        where=is_tick if gap_sec is None else is_tick | (interval > gap_sec),
    )
    return transitions.select(
        "heartbeat_id",
        "target_table",
        F.col("observed_at").alias("tick_observed_at"),
        F.col("max_source_ts").alias("tick_max_source_ts"),
        F.col("previous.max_source_ts").alias("prev_max_source_ts"),
        F.col("previous.observed_at").alias("prev_observed_at"),
        interval.alias("interval_sec"),
        is_tick.alias("is_tick"),
    )


def cdc_ticks(heartbeats: DataFrame, after: datetime | None = None) -> DataFrame:
    """Return ticks with their previous heartbeat, optionally only those strictly after `after`.

    A table's first heartbeat is never a tick, nor is one whose current or previous source timestamp
    is null. A timestamp decrease is not a tick, but the increase that follows it is.
    """
    ticks = _get_heartbeat_transitions(heartbeats).drop("is_tick")
    return (
        ticks.where(F.col("tick_observed_at") > timestamp_ntz_literal(after))
        if after
        else ticks
    )


def cdc_cycles(ticks: DataFrame) -> DataFrame:
    """Add `prev_tick_observed_at` and `cycle_sec`, both null for a table's first tick."""
    cycle_start = F.col("previous.tick_observed_at")
    cycle_sec = seconds_between(cycle_start, "tick_observed_at")
    lagged = with_previous_row(
        ticks, ["target_table"], TICK_ORDER, ["tick_observed_at"]
    )
    return lagged.withColumns(
        {"prev_tick_observed_at": cycle_start, "cycle_sec": cycle_sec}
    ).drop("previous")


def compute_observed_cycles(
    heartbeats: DataFrame, gap_sec: int = POLL_GAP_SEC
) -> DataFrame:
    """Return one row per cycle, keyed by the `heartbeat_id` of its closing tick.

    `blind` marks a cycle that contains a polling gap and so may actually span several cycles.
    `opening_staleness_sec` is the table's staleness at the tick that started the cycle.
    """
    is_tick = F.col("is_tick")
    is_after_gap = F.col("interval_sec") > gap_sec
    tick_struct = F.struct(*TICK_ORDER, "tick_max_source_ts")
    transitions = with_window_aggregates(
        _get_heartbeat_transitions(heartbeats, gap_sec),
        ["target_table"],
        TICK_ORDER,
        opening=preceding_max(F.when(is_tick, tick_struct)),
        last_gap_end=preceding_max(F.when(is_after_gap, F.col("tick_observed_at"))),
    )
    cycle_start = F.col("opening.tick_observed_at")
    return transitions.where(is_tick & cycle_start.isNotNull()).select(
        "heartbeat_id",
        "target_table",
        cycle_start.alias("cycle_start"),
        F.col("tick_observed_at").alias("cycle_end"),
        seconds_between(cycle_start, "tick_observed_at").alias("cycle_sec"),
        seconds_between("opening.tick_max_source_ts", cycle_start).alias(
            "opening_staleness_sec"
        ),
        (is_after_gap | (F.col("last_gap_end") > cycle_start).eqNullSafe(True)).alias(
            "blind"
        ),
    )


def _get_recent_intervals(
    heartbeats: DataFrame, after: datetime, measure: str
) -> DataFrame:
    if measure == "interval_sec":
        return cdc_ticks(heartbeats, after)
    if measure == "cycle_sec":
        cycles = cdc_cycles(cdc_ticks(heartbeats)).where(F.isnotnull(measure))
        return cycles.where(F.col("tick_observed_at") > timestamp_ntz_literal(after))
    raise ValueError(f"measure has to be interval_sec or cycle_sec, not {measure}")


def cdc_interval_by_table(
    heartbeats: DataFrame,
    as_of: datetime,
    span: timedelta = DAY,
    measure: str = "interval_sec",
) -> DataFrame:
    """Summarise the distribution of `interval_sec` or `cycle_sec` for each table's recent ticks."""
    ticks = _get_recent_intervals(heartbeats, as_of - span, measure)
    return ticks.groupBy("target_table").agg(
        F.count("*").alias("tick_count"),
        F.avg(measure).alias(f"avg_{measure}"),
        *p50_and_p95(measure, measure, exact=True),
        F.max(measure).alias(f"max_{measure}"),
        F.min(measure).alias(f"min_{measure}"),
    )


def cdc_interval_by_hour(
    heartbeats: DataFrame,
    as_of: datetime,
    span: timedelta = WEEK,
    timezone: str = BUSINESS_TIMEZONE,
    measure: str = "interval_sec",
) -> DataFrame:
    """Return the recent tick count and p50/p95 of `measure` by table and local hour of day."""
    ticks = _get_recent_intervals(heartbeats, as_of - span, measure)
    hour = local_hour("tick_observed_at", timezone).alias("hour_of_day_et")
    return ticks.groupBy("target_table", hour).agg(
        F.count("*").alias("tick_count"), *p50_and_p95(measure, measure, exact=True)
    )


def refresh_cycle_distribution(heartbeats: DataFrame) -> DataFrame:
    """Summarise each table's cycle durations against the expected range of 3 to 15 minutes.

    Cycles with a polling gap are counted in `blind_cycles` and excluded from all other metrics.
    """
    gap_free_cycle_sec = F.when(~F.col("blind"), F.col("cycle_sec"))
    cycles = compute_observed_cycles(heartbeats)
    return cycles.groupBy("target_table").agg(
        F.count_if("blind").alias("blind_cycles"),
        F.count(gap_free_cycle_sec).alias("cycle_count"),
        F.count_if(gap_free_cycle_sec < 3 * 60).alias("under_3_min"),
        F.count_if(gap_free_cycle_sec.between(3 * 60, 15 * 60)).alias(
            "from_3_to_15_min"
        ),
        F.count_if(gap_free_cycle_sec > 15 * 60).alias("over_15_min"),
        *p50_and_p95(gap_free_cycle_sec, "cycle_sec", exact=True),
        F.max(gap_free_cycle_sec).alias("max_cycle_sec"),
    )


def business_hours_slowdown(
    heartbeats: DataFrame,
    as_of: datetime,
    span: timedelta = WEEK,
    timezone: str = BUSINESS_TIMEZONE,
) -> DataFrame:
    """Return each table's median recent cycle in and outside business hours, and their ratio."""
    cycles = _get_recent_intervals(heartbeats, as_of - span, "cycle_sec").withColumn(
        "business", in_business_hours("tick_observed_at", timezone)
    )
    is_business_hours = F.col("business")
    cycle_sec = F.col("cycle_sec")
    medians = cycles.groupBy("target_table").agg(
        F.count_if(is_business_hours).alias("business_cycles"),
        F.count_if(~is_business_hours).alias("other_cycles"),
        F.median(F.when(is_business_hours, cycle_sec)).alias("business_p50_sec"),
        F.median(F.when(~is_business_hours, cycle_sec)).alias("other_p50_sec"),
    )
    return medians.withColumn(
        "slowdown", F.try_divide("business_p50_sec", "other_p50_sec")
    )


def adaptive_missed_windows(
    heartbeats: DataFrame,
    fixed_threshold_sec: int = MISSED_WINDOW_SEC,
    median_multiplier: float = 2,
) -> DataFrame:
    """Count each table's source timestamp jumps that exceed a fixed or an adaptive threshold.

    The adaptive threshold is `median_multiplier` times the table's median jump.
    """
    jump_micros = micros_between("prev_max_source_ts", "tick_max_source_ts").alias(
        "jump"
    )
    jump_counts = (
        cdc_ticks(heartbeats)
        .groupBy("target_table", jump_micros)
        .agg(F.count("*").alias("n"))
    )
    median_jumps = (
        with_ranks(jump_counts, ["target_table"], "jump", band_width=MICROS_PER_SECOND)
        .groupBy("target_table")
        .agg(ranked_percentile("jump", 0.5).alias("typical"))
    )
    exceeds_fixed = F.col("jump") > fixed_threshold_sec * MICROS_PER_SECOND
    exceeds_adaptive = F.col("jump") > median_multiplier * F.col("typical")

    def count_ticks_if(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        salted_join(jump_counts, median_jumps, ["target_table"], spread_by="jump")
        .groupBy("target_table")
        .agg(
            F.sum("n").alias("tick_count"),
            (F.max("typical") / MICROS_PER_SECOND).alias("typical_jump_sec"),
            count_ticks_if(exceeds_fixed).alias("fixed_flags"),
            count_ticks_if(exceeds_adaptive).alias("adaptive_flags"),
            count_ticks_if(exceeds_fixed & exceeds_adaptive).alias("both_flags"),
        )
    )


def publish_delay(heartbeats: DataFrame, gap_sec: int = POLL_GAP_SEC) -> DataFrame:
    """Estimate each table's delay from source timestamp to visibility, excluding polling latency.

    A load became visible after both its source timestamp and the previous poll, and before the poll
    that detected it; the estimate is the midpoint of that range. Future timestamps and ticks after
    a polling gap are excluded.
    """
    max_delay = seconds_between("tick_max_source_ts", "tick_observed_at")
    min_delay = F.greatest(
        seconds_between("tick_max_source_ts", "prev_observed_at"), F.lit(0)
    )
    delay_counts = (
        cdc_ticks(heartbeats)
        .where((F.col("interval_sec") <= gap_sec) & (max_delay >= 0))
        .groupBy("target_table", F.floor((min_delay + max_delay) / 2).alias("delay"))
        .agg(F.count("*").alias("n"))
    )
    ranked = with_ranks(delay_counts, ["target_table"], "delay", band_width=2**16)
    return ranked.groupBy("target_table").agg(
        F.sum("n").alias("load_count"),
        ranked_percentile("delay", 0.5).alias("p50_delay_sec"),
        ranked_percentile("delay", 0.95).alias("p95_delay_sec"),
        F.max("delay").alias("max_delay_sec"),
    )


def poll_interval_sizing(
    heartbeats: DataFrame, intervals_sec: Sequence[int] = (120, 300, 900, 3600)
) -> DataFrame:
    """Simulate longer poll intervals and report the added latency and merged ticks per table.

    Each tick is delayed to the next multiple of the interval. Ticks that fall into the same poll
    are merged, so a row changed by all of them would be logged only once.
    """
    interval = F.col("poll_interval_sec")
    observed_at_sec = to_whole_seconds("tick_observed_at")
    added_latency = F.pmod(-observed_at_sec, interval)
    polls_with_ticks = (
        cdc_ticks(heartbeats)
        .withColumn(
            "poll_interval_sec",
            F.explode(F.lit(list(intervals_sec)).cast("array<long>")),
        )
        .groupBy(
            (observed_at_sec + added_latency).alias("poll"), "target_table", interval
        )
        .agg(F.count("*").alias("ticks"), F.sum(added_latency).alias("waited"))
    )
    return polls_with_ticks.groupBy("target_table", interval).agg(
        F.sum("ticks").alias("tick_count"),
        (F.sum("ticks") - F.count("*")).alias("merged_ticks"),
        (F.sum("waited") / F.sum("ticks")).alias("avg_added_latency_sec"),
    )
