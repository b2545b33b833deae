"""Registry of named reports on a state folder and its watched tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from stampwatch.frames import union_by_name
from stampwatch.functions import named_column
from stampwatch.functions.keys import key_string
from stampwatch.functions.times import DAY, WEEK
from stampwatch.model import (
    CHANGE_LOG,
    HEARTBEAT_LOG,
    RUN_LOG,
    SEEN_PKS,
    WATERMARK_STATE,
)
from stampwatch.operators import (
    audit,
    blind_spots,
    cadence,
    captures,
    clusters,
    co_refresh,
    freshness,
    history,
    key_search,
    latency,
    profiling,
    replica,
    runs,
    strategy,
    summaries,
)
from stampwatch.operators.detection import Watermarks
from stampwatch.operators.heartbeats import collect_watermarks
from stampwatch.plans import learning, maintenance
from stampwatch.plans.preview import pending_events
from stampwatch.plans.replica import reconcile_replicas, replica_in_force
from stampwatch.plans.trailing import read_trailing_heartbeats
from stampwatch.sources.scan import report_per_source, read_source, scan_watch_set
from stampwatch.sources.watch_list import TableSpec, WatchList
from stampwatch.state.folders import new_work_folder
from stampwatch.state.store import StateStore


@dataclass(frozen=True)
class ReportInputs:
    """Inputs available to a report. Each one is read lazily, on access."""

    state: StateStore
    as_of: datetime
    specs: WatchList = ()

    @property
    def heartbeats(self) -> DataFrame:
        return self.state.read(HEARTBEAT_LOG)

    @property
    def changes(self) -> DataFrame:
        return self.state.read(CHANGE_LOG)

    @property
    def week_of_changes(self) -> DataFrame:
        return self.state.read(CHANGE_LOG, since=self.as_of - WEEK)

    @property
    def runs(self) -> DataFrame:
        return self.state.read(RUN_LOG)

    @property
    def seen(self) -> DataFrame:
        return self.state.read(SEEN_PKS)

    @property
    def marks(self) -> Watermarks:
        return collect_watermarks(self.state.read(WATERMARK_STATE), self.specs)

    @property
    def rows(self) -> DataFrame:
        return scan_watch_set(self.state.spark, self.specs)

    @property
    def copied(self) -> WatchList:
        """Specs of the tables that have a downstream replica."""
        return [spec for spec in self.specs if spec.replica]

    @property
    def captured(self) -> WatchList:
        """Specs of the tables that have captures, pointed at the captures instead of the source."""
        specs = (spec for spec in self.specs if spec.captures)
        return [
            replace(s, location=s.captures, format="parquet", options={}) for s in specs
        ]

    @property
    def drift(self) -> DataFrame | None:
        """Drift ratios of the replicated tables, or None if no table has a replica."""

        def compute_table_drift(spec):
            source_df = read_source(self.state.spark, spec)
            replica_df = replica_in_force(spec, self.state)
            content_columns = replica.get_shared_content_columns(
                source_df, replica_df, spec
            )
            changes = self.state.read(CHANGE_LOG, of=[spec])
            refresh_plan = replica.plan_refresh(
                source_df, replica_df, changes, spec, content_columns
            )
            return strategy.compute_drift_ratios(refresh_plan, spec)

        return (
            union_by_name(map(compute_table_drift, self.copied))
            if self.copied
            else None
        )


def _key_inversions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute `key_inversion_rate` for a table's integral key columns."""
    int_keys = [
        name for name in spec.key_columns if profiling.is_integral_column(rows, name)
    ]
    return (
        profiling.key_inversion_rate(rows, int_keys, spec.ts_col)
        if int_keys
        else rows.select().limit(0)
    )


def _content_changes(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Run `detect_content_changes` and project the result to a schema shared by all tables."""
    changes = captures.detect_content_changes(rows, spec)
    row_pk = key_string(*map(named_column, spec.key_columns)).alias("row_pk")
    return changes.select(
        row_pk, "captured_at", "prev_captured_at", "old_hash", "new_hash"
    )


Report = Callable[[ReportInputs], DataFrame]

STATE_REPORTS: dict[str, Report] = {
    "current_freshness": lambda ctx: freshness.current_freshness(ctx.heartbeats),
    "stalest_tables": lambda ctx: freshness.stalest_tables(ctx.heartbeats),
    "heartbeat_coverage": lambda ctx: freshness.heartbeat_coverage(ctx.heartbeats),
    "source_stalls": lambda ctx: freshness.source_stalls(ctx.heartbeats),
    "source_regressions": lambda ctx: freshness.source_regressions(ctx.heartbeats),
    "cdc_cycles": lambda ctx: cadence.cdc_cycles(cadence.cdc_ticks(ctx.heartbeats)),
    "refresh_cycle_distribution": lambda ctx: cadence.refresh_cycle_distribution(
        ctx.heartbeats
    ),
    "business_hours_slowdown": lambda ctx: cadence.business_hours_slowdown(
        read_trailing_heartbeats(ctx.state.read, ctx.as_of - WEEK, cycles=True),
        ctx.as_of,
    ),
    "adaptive_missed_windows": lambda ctx: cadence.adaptive_missed_windows(
        ctx.heartbeats
    ),
    "publish_delay": lambda ctx: cadence.publish_delay(ctx.heartbeats),
    "poll_interval_sizing": lambda ctx: cadence.poll_interval_sizing(ctx.heartbeats),
    "cycle_forecast": lambda ctx: learning.backtest_cycle_model(
        ctx.heartbeats, ctx.as_of - DAY, new_work_folder(ctx.state.spark, "cycle-model")
    ),
    "breach_attribution": lambda ctx: latency.breach_attribution(ctx.changes, ctx.runs),
    "bulk_restamps": lambda ctx: history.bulk_restamps(ctx.changes),
    "key_lifecycle": lambda ctx: history.key_lifecycle(ctx.changes),
    "hot_rows_approx": lambda ctx: summaries.find_hot_keys(ctx.changes),
    "changed_keys_approx": lambda ctx: summaries.changed_keys(
        maintenance.read_daily_summaries(ctx.state, "keys")
    ),
    "latency_rollup_approx": lambda ctx: summaries.monthly_latency(
        maintenance.read_daily_summaries(ctx.state, "latency")
    ),
    "learned_latency_limits": lambda ctx: learning.backtest_latency_limits(
        ctx.changes,
        ctx.as_of - WEEK,
        new_work_folder(ctx.state.spark, "latency-limits"),
    ),
    "recent_runs": lambda ctx: runs.recent_runs(ctx.runs),
    "latest_open_runs": lambda ctx: runs.latest_open_runs(ctx.runs, ctx.as_of),
    "explain_missed_windows": lambda ctx: runs.explain_missed_windows(ctx.runs),
    "error_streaks": lambda ctx: runs.error_streaks(ctx.runs),
    "overlapping_runs": lambda ctx: runs.overlapping_runs(ctx.runs),
    "polling_gaps": lambda ctx: runs.polling_gaps(ctx.heartbeats, ctx.runs, ctx.as_of),
    "run_count_reconciliation": lambda ctx: audit.run_count_reconciliation(
        ctx.runs, ctx.changes
    ),
    "row_count_reconciliation": lambda ctx: audit.row_count_reconciliation(
        ctx.heartbeats, ctx.changes
    ),
    "state_audit": lambda ctx: audit.state_audit(ctx.state.read),
    "refresh_strategy_inputs": lambda ctx: strategy.refresh_strategy_inputs(
        ctx.heartbeats, ctx.week_of_changes, ctx.as_of
    ),
    "refresh_bucket_choice": lambda ctx: strategy.choose_refresh_strategy(
        ctx.heartbeats, ctx.week_of_changes, ctx.as_of, ctx.drift
    ),
    "refresh_profile_clusters": lambda ctx: clusters.refresh_profile_clusters(
        ctx.heartbeats, ctx.changes
    ),
    "co_refresh_groups": lambda ctx: co_refresh.co_refresh_groups(ctx.heartbeats),
}

# These reports also read the watched source tables.
SOURCE_REPORTS: dict[str, Report] = {
    "pending_change_summary": lambda ctx: latency.exact_change_volume(
        pending_events(ctx.rows, ctx.state.read, ctx.specs, ctx.as_of)
    ),
    "late_arrivals": lambda ctx: blind_spots.late_arrivals(
        ctx.rows, ctx.seen, ctx.specs, ctx.marks, ctx.as_of
    ),
    "window_sizing": lambda ctx: blind_spots.window_sizing(
        ctx.rows, ctx.seen, ctx.specs, ctx.marks, ctx.as_of
    ),
    "delete_coverage": lambda ctx: blind_spots.delete_coverage(
        ctx.rows, ctx.seen, ctx.changes, ctx.specs
    ),
    "zombie_rows": lambda ctx: history.zombie_rows(ctx.rows, ctx.changes, ctx.specs),
    "duplicate_key_losses": lambda ctx: report_per_source(
        ctx.state.spark, ctx.specs, blind_spots.duplicate_key_losses
    ),
    "key_profile": lambda ctx: report_per_source(
        ctx.state.spark,
        ctx.specs,
        lambda rows, spec: profiling.key_profile(rows, spec.key_columns),
    ),
    "key_profile_approx": lambda ctx: report_per_source(
        ctx.state.spark, ctx.specs, lambda rows, _: profiling.key_profile_approx(rows)
    ),
    "candidate_key_search": lambda ctx: report_per_source(
        ctx.state.spark, ctx.specs, lambda rows, _: key_search.find_candidate_keys(rows)
    ),
    "timestamp_profile": lambda ctx: report_per_source(
        ctx.state.spark,
        ctx.specs,
        lambda rows, _: profiling.timestamp_profile(rows, ctx.as_of),
    ),
    "key_inversion_rate": lambda ctx: report_per_source(
        ctx.state.spark, ctx.specs, _key_inversions
    ),
    "detect_content_changes": lambda ctx: report_per_source(
        ctx.state.spark, ctx.captured, _content_changes
    ),
    "capture_transitions": lambda ctx: report_per_source(
        ctx.state.spark, ctx.captured, captures.capture_transitions
    ),
    "replica_drift": lambda ctx: report_per_source(
        ctx.state.spark,
        ctx.copied,
        lambda rows, spec: replica.replica_drift(
            rows, replica_in_force(spec, ctx.state), spec
        ),
    ),
    "replica_reconciliation": lambda ctx: reconcile_replicas(ctx.specs, ctx.state),
}

REPORTS = STATE_REPORTS | SOURCE_REPORTS
