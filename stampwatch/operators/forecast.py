"""Forecast, at each refresh, the time until the next refresh is observed.

A cycle deviates from its table's median for two reasons: loads are slower during business hours,
and loads run on a schedule, so a refresh observed late is followed by a shorter cycle. The model is

    cycle = base_sec - slope * clamp(staleness at the opening tick, low_sec, high_sec)

fitted per table, separately for business and non-business hours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.times import in_business_hours
from stampwatch.model import BUSINESS_TIMEZONE
from stampwatch.operators.joins import lookup_join, salted_join
from stampwatch.operators.sequences import last_row_per_group

MODEL_GROUP_KEYS = ["target_table", "business"]
CANDIDATE_SLOPES = [0.0, 0.5, 1.0]


def _with_cycle_features(cycles: DataFrame, timezone: str) -> DataFrame:
    staleness = F.greatest("opening_staleness_sec", F.lit(0))
    return cycles.withColumns(
        {"business": in_business_hours("cycle_start", timezone), "staleness": staleness}
    )


def _staleness_adjustment() -> Column:
    return F.col("slope") * F.least(F.greatest("staleness", "low_sec"), "high_sec")


def _predicted_cycle_sec() -> Column:
    return F.greatest(F.col("base_sec") - _staleness_adjustment(), F.lit(0.0))


def fit_cycle_model(
    cycles: DataFrame,
    timezone: str = BUSINESS_TIMEZONE,
    min_cycles: int = 20,
    max_staleness_sec: int = 86_400,
) -> DataFrame:
    """Fit the model to materialised `compute_observed_cycles` output, minimising absolute error.

    A fit replaces the table's median baseline only if it has at least `min_cycles` samples and its
    mean error reduction exceeds one standard error. Staleness is capped at `max_staleness_sec`.
    """
    cycles = _with_cycle_features(cycles, timezone)
    cycle_sec = F.col("cycle_sec")
    staleness_bounds = F.percentile(
        F.least("staleness", F.lit(max_staleness_sec)), [0.05, 0.95]
    )
    table_stats = cycles.groupBy("target_table").agg(
        F.median(cycle_sec).alias("median_sec"),
        F.round(staleness_bounds[0]).alias("low_sec"),
        F.round(staleness_bounds[1]).alias("high_sec"),
    )
    candidate_keys = [*MODEL_GROUP_KEYS, "slope"]
    candidates = salted_join(
        cycles, table_stats, ["target_table"], spread_by="cycle_start"
    ).withColumn("slope", F.explode(F.lit(CANDIDATE_SLOPES)))
    intercepts = candidates.groupBy(*candidate_keys).agg(
        F.median(cycle_sec + _staleness_adjustment()).alias("base_sec")
    )
    gain = F.abs(cycle_sec - F.col("median_sec")) - F.abs(
        cycle_sec - _predicted_cycle_sec()
    )
    gain_lower_bound = F.avg(gain) - F.stddev(gain) / F.sqrt(F.count("*"))
    fitted_models = (
        salted_join(candidates, intercepts, candidate_keys, spread_by="cycle_start")
        .groupBy(*candidate_keys, "base_sec", "low_sec", "high_sec")
        .agg(
            F.when(F.count("*") >= min_cycles, F.round(gain_lower_bound, 6)).alias(
                "gain_sec"
            )
        )
        .where("gain_sec > 0")
    )
    baseline_models = table_stats.withColumnRenamed(
        "median_sec", "base_sec"
    ).withColumns(
        {
            "business": F.explode(F.lit([True, False])),
            "slope": F.lit(0.0),
            "gain_sec": F.lit(0.0),
        }
    )
    return last_row_per_group(
        union_by_name([fitted_models, baseline_models]),
        MODEL_GROUP_KEYS,
        ["gain_sec", "slope"],
    )


def forecast_cycles(
    cycles: DataFrame, model: DataFrame, timezone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Return each cycle's actual duration and the prediction at its start, for modelled tables."""
    return lookup_join(
        _with_cycle_features(cycles, timezone),
        model,
        MODEL_GROUP_KEYS,
        spread_by="cycle_start",
    ).select(
        "heartbeat_id",
        "target_table",
        "cycle_start",
        F.col("cycle_sec").alias("actual_cycle_sec"),
        _predicted_cycle_sec().alias("predicted_cycle_sec"),
    )
