"""Refresh strategy selection for each table's downstream replica."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.times import DAY, HOUR, WEEK, period_index
from stampwatch.model import DELETE, INSERT, ROW_KEY, UPDATE
from stampwatch.operators.cadence import cdc_ticks, refresh_cycle_distribution
from stampwatch.operators.heartbeats import HEARTBEAT_ORDER
from stampwatch.operators.sequences import filter_trailing_window
from stampwatch.sources.watch_list import TableSpec

_KEYS_BY_TYPE = {
    "inserted_keys": INSERT,
    "updated_keys": UPDATE,
    "deleted_keys": DELETE,
}


@dataclass(frozen=True)
class RefreshPolicy:
    """Cost model and thresholds for replica refreshes. Costs are measured in full-reload rows.

    Attributes:
        max_refreshes_per_day: the upper limit on a replica's refresh frequency.
        lazy_below_refreshes_per_day: tables that need fewer refreshes are loaded on demand.
        merge_overhead_rows: the fixed cost of one incremental refresh.
        merged_row_cost: the cost of merging one changed row.
        max_unlogged_drift: the fraction of keys that may be out of sync after an incremental refresh.
    """

    max_refreshes_per_day: float = 24
    lazy_below_refreshes_per_day: float = 1
    merge_overhead_rows: float = 5_000
    merged_row_cost: float = 10
    max_unlogged_drift: float = 0.01


def refresh_strategy_inputs(
    heartbeats: DataFrame,
    changes: DataFrame,
    as_of: datetime,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Return each polled table's current size and recent refreshes, changed keys and active hours.

    `churn` is the ratio of changed keys to the table's row count.
    """
    recent_changes = filter_trailing_window(changes, "observed_at", as_of, lookback)
    return _compute_size_and_churn(
        heartbeats, recent_changes, tick_count=cdc_ticks(heartbeats, as_of - lookback)
    )


def _compute_size_and_churn(
    heartbeats: DataFrame, recent_changes: DataFrame, **extra_dfs: DataFrame
) -> DataFrame:
    """Compute each polled table's size, change metrics and row count in each of `extra_dfs`."""
    changed_keys = recent_changes.groupBy(*ROW_KEY).agg(
        *[
            F.max(F.col("change_type") == change_type).alias(name)
            for name, change_type in _KEYS_BY_TYPE.items()
        ]
    )
    change_hours = recent_changes.select(
        "target_table", period_index("observed_at", HOUR).alias("hour")
    )
    dfs_to_count = {
        **extra_dfs,
        "changed_keys": changed_keys,
        "active_hours": change_hours.distinct(),
    }
    count_cols = [*extra_dfs, "changed_keys", *_KEYS_BY_TYPE, "active_hours"]
    activity = (
        union_by_name(
            df.withColumn(name, F.lit(True)) for name, df in dfs_to_count.items()
        )
        .groupBy("target_table")
        .agg(*[F.count_if(name).alias(name) for name in count_cols])
    )
    table_sizes = heartbeats.groupBy("target_table").agg(
        F.max_by("row_count", F.struct(*HEARTBEAT_ORDER)).alias("row_count")
    )
    return (
        table_sizes.join(activity, "target_table", "left")
        .fillna(0, count_cols)
        .withColumn("churn", F.try_divide("changed_keys", "row_count"))
    )


def compute_drift_ratios(refresh_plan: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the fraction of keys left out of sync by a merge, from `plan_refresh` output."""
    in_source_or_replica = F.isnotnull("action") | ~F.col("in_sync")
    return refresh_plan.where(in_source_or_replica).agg(
        F.lit(spec.name).alias("target_table"),
        F.avg((~F.col("in_sync")).cast("double")).alias("unlogged_drift"),
    )


def choose_refresh_strategy(
    heartbeats: DataFrame,
    changes: DataFrame,
    as_of: datetime,
    drift: DataFrame | None = None,
    lookback: timedelta = WEEK,
    policy: RefreshPolicy = RefreshPolicy(),
) -> DataFrame:
    """Assign each table a `full_swap`, `incremental` or `lazy` strategy, with the reason.

    A replica only needs refreshing as often as its source both refreshes and changes. Tables that
    rarely do are `lazy`. The rest use the cheaper of a full reload and an incremental merge, unless
    `drift` (from `compute_drift_ratios`) shows that the log misses too many changes for a merge to
    keep the replica in sync.
    """

    def build_choice(strategy, reason):
        return F.struct(
            F.lit(strategy).alias("strategy"), F.lit(reason).alias("reason")
        )

    exceeds_max_drift = F.col("unlogged_drift") > policy.max_unlogged_drift
    rarely_changes = F.col("refreshes_per_day") < policy.lazy_below_refreshes_per_day
    choice = (
        F.when(rarely_changes, build_choice("lazy", "seldom_changes"))
        .when(exceeds_max_drift, build_choice("full_swap", "log_incomplete"))
        .when(
            F.expr("full_swap_cost <= incremental_cost"),
            build_choice("full_swap", "reload_cheaper"),
        )
        .otherwise(build_choice("incremental", "merge_cheaper"))
    )
    costs = _estimate_refresh_costs(heartbeats, changes, as_of, drift, lookback, policy)
    return costs.withColumn("choice", choice).select(
        "target_table",
        "choice.*",
        "row_count",
        "p50_cycle_sec",
        "churn",
        "unlogged_drift",
        "refreshes_per_day",
        "full_swap_cost",
        "incremental_cost",
    )


def _estimate_refresh_costs(
    heartbeats: DataFrame,
    changes: DataFrame,
    as_of: datetime,
    drift: DataFrame | None,
    lookback: timedelta,
    policy: RefreshPolicy,
) -> DataFrame:
    """Return each table's metrics and estimated daily costs of full and incremental refreshes."""
    lookback_days = lookback / DAY
    recent_heartbeats = filter_trailing_window(
        heartbeats, "observed_at", as_of, lookback
    )
    cycles = refresh_cycle_distribution(recent_heartbeats).withColumn(
        "unlogged_drift", F.expr("double(NULL)")
    )
    metrics = (
        union_by_name([cycles] if drift is None else [cycles, drift])
        .groupBy("target_table")
        .agg(*[F.max(name).alias(name) for name in ("p50_cycle_sec", "unlogged_drift")])
    )
    cycles_per_active_hour = F.greatest(
        F.try_divide(F.lit(3600), "p50_cycle_sec"), F.lit(1)
    )
    uncapped_refreshes = (
        F.least(F.col("active_hours") * cycles_per_active_hour, "changed_keys")
        / lookback_days
    )
    refreshes_per_day = F.col("refreshes_per_day")
    return (
        _compute_size_and_churn(
            heartbeats, filter_trailing_window(changes, "observed_at", as_of, lookback)
        )
        .join(metrics, "target_table", "left")
        .withColumn(
            "refreshes_per_day",
            F.least(uncapped_refreshes, F.lit(policy.max_refreshes_per_day)),
        )
        .withColumns(
            {
                "full_swap_cost": refreshes_per_day * F.col("row_count"),
                "incremental_cost": refreshes_per_day * policy.merge_overhead_rows
                + F.col("changed_keys") / lookback_days * policy.merged_row_cost,
            }
        )
    )
