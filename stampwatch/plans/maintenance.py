"""Maintenance jobs that rewrite state tables. Each replaces a table atomically and is idempotent.

These jobs block while a poll or sweep is running, and vice versa.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.times import timestamp_ntz_literal
from stampwatch.model import (
    CHANGE_LOG,
    HEARTBEAT_LOG,
    RUN_LOG,
    SEEN_PKS,
    STATE_TABLES,
    WATERMARK_STATE,
)
from stampwatch.operators import heartbeats, summaries, upkeep
from stampwatch.operators.joins import lookup_join
from stampwatch.operators.upkeep import RetentionPolicy
from stampwatch.plans.replica import replica_differences
from stampwatch.session import parallel_map, run_concurrently
from stampwatch.sources.scan import scan_watch_set
from stampwatch.sources.watch_list import WatchList
from stampwatch.state.folders import GRACE_PERIOD, Folder, VersionedFolder, materialize
from stampwatch.state.layout import ARRIVAL, in_storage_order
from stampwatch.state.store import PER_TABLE_DIRS, POLLER, StateStore

# Summary kind -> (function that aggregates events, function that merges summaries by table and day).
DAILY_SUMMARIES: dict[str, tuple[Callable, Callable]] = {
    "keys": (summaries.daily_key_summaries, summaries.merge_key_summaries),
    "latency": (summaries.daily_latency_summaries, summaries.merge_latency_summaries),
}

_PROCESSED = "counted"


def maintain(
    specs: WatchList,
    state: StateStore,
    as_of: datetime,
    grace: timedelta = GRACE_PERIOD,
) -> list[str]:
    """Run the daily maintenance jobs and return the result of `expire_versions`.

    Every event is counted in the retention tiers and daily summaries before compaction can drop it.
    """
    with state.turn() as state:
        run_concurrently(
            lambda: apply_retention(state, as_of),
            *[partial(update_daily_summaries, state, kind) for kind in DAILY_SUMMARIES],
        )
        run_concurrently(
            lambda: compact_change_log(state, as_of),
            lambda: prune_seen_keys(specs, state, as_of),
            lambda: compact_small_files(state),
        )
    return expire_versions(state, grace)


def rebuild_marks(state: StateStore, as_of: datetime) -> DataFrame:
    """Upsert watermarks from the heartbeat log and return all of them with the `action` taken."""
    with state.turn(POLLER) as state:
        watermarks = state.read(WATERMARK_STATE)
        heartbeat_log = state.read(HEARTBEAT_LOG)
        merged = materialize(
            heartbeats.advance_watermarks(watermarks, heartbeat_log, as_of)
        )
        state.replace(WATERMARK_STATE, lambda _: merged)
    return merged


def compact_change_log(
    state: StateStore, as_of: datetime, detail: timedelta = RetentionPolicy.detail
) -> None:
    """Deduplicate the change log and drop expired detail rows. `maintain` aggregates them first."""
    with state.turn() as state:
        state.replace(
            CHANGE_LOG,
            lambda log: in_storage_order(
                upkeep.compact_change_log(log, as_of, detail), CHANGE_LOG
            ),
        )


def compact_small_files(state: StateStore) -> None:
    """Compact the small files that every poll appends to the heartbeat and run logs."""
    with state.turn() as state:
        logs = [HEARTBEAT_LOG, RUN_LOG]
        parallel_map(
            lambda log: state.replace(log, partial(in_storage_order, log=log)), logs
        )


def prune_seen_keys(specs: WatchList, state: StateStore, as_of: datetime) -> None:
    """Deduplicate the seen keys and drop fact table keys that are outside the lookback window."""
    fact_specs = [spec for spec in specs if spec.is_fact]
    with state.turn(POLLER) as state:
        rows = scan_watch_set(state.spark, fact_specs) if fact_specs else None
        state.replace(
            SEEN_PKS,
            lambda seen_keys: upkeep.prune_seen_keys(
                seen_keys, rows, fact_specs, as_of
            ),
        )


def repair_zone_skew(state: StateStore) -> DataFrame:
    """Correct latency and staleness values that are off by whole hours, and report them.

    Retention tiers and summaries are not recomputed, so run this before the first maintenance run.
    """
    with state.turn() as state:

        def repair_log(log):
            original = state.replace(log, partial(upkeep.repair_zone_skew, log=log))
            return upkeep.zone_skew(original, log)

        return union_by_name(parallel_map(repair_log, upkeep.DURATION_COLUMNS_BY_LOG))


def apply_retention(
    state: StateStore, as_of: datetime, policy: RetentionPolicy = RetentionPolicy()
) -> None:
    """Store the change log in retention tiers: raw events, hourly summaries and daily summaries.

    Each run assigns the stored detail rows and newly arrived events to tiers by age, however late
    they arrive. Each event is therefore counted exactly once, even after compaction drops it.
    """
    versions = _retention_tier_versions(state)
    detail_cutoff = as_of - policy.detail
    with state.turn() as state:
        latest = versions.latest()
        draft, previous_summaries = versions.draft_after(latest), None
        if latest and detail_cutoff < datetime.fromisoformat(
            previous_cutoff := versions.notes(latest)["until"]
        ):
            raise ValueError(
                f"events up to {previous_cutoff} have already lost their detail"
            )
        events = _read_unprocessed_events(state, latest, draft)
        if latest:
            events = union_by_name(
                [events, (latest / "detail").read(CHANGE_LOG.schema)]
            )
            previous_summaries = (latest / "summaries").read(upkeep.SUMMARY_SCHEMA)
        is_detail = F.col("observed_at") > timestamp_ntz_literal(detail_cutoff)
        rollups = upkeep.build_summary_tiers(
            events.where(~is_detail), previous_summaries, as_of, policy
        )
        run_concurrently(
            lambda: (draft / "detail").append(events.where(is_detail)),
            lambda: (draft / "summaries").append(rollups, partition_by=["tier"]),
        )
        state.commit(versions, draft, until=detail_cutoff.isoformat())


def read_retained_history(state: StateStore) -> DataFrame:
    """Return the union of all retention tiers, with each raw event as a single-event summary."""
    version = _retention_tier_versions(state).current()
    detail = upkeep.events_to_summaries(
        (version / "detail").read(CHANGE_LOG.schema), F.lit("detail")
    )
    return union_by_name([detail, (version / "summaries").read(upkeep.SUMMARY_SCHEMA)])


def update_daily_summaries(state: StateStore, kind: str) -> DataFrame:
    """Merge new events, including late-arriving ones, into the given kind of `DAILY_SUMMARIES`."""
    (summarize, merge), versions = DAILY_SUMMARIES[kind], _daily_summary_versions(
        state, kind
    )
    with state.turn() as state:
        latest = versions.latest()
        draft = versions.draft_after(latest)
        daily_summaries = summarize(_read_unprocessed_events(state, latest, draft))
        if latest:
            daily_summaries = merge(
                daily_summaries.union((latest / "days").read(daily_summaries.schema))
            )
        daily_summaries = (draft / "days").store(daily_summaries)
        state.commit(versions, draft)
    return daily_summaries


def read_daily_summaries(state: StateStore, kind: str) -> DataFrame:
    """Read the stored `DAILY_SUMMARIES` of the given kind."""
    return (_daily_summary_versions(state, kind).current() / "days").read()


def expire_versions(state: StateStore, grace: timedelta = GRACE_PERIOD) -> list[str]:
    """Delete the versions that this process wrote and that were superseded at least `grace` ago.

    This bounds the storage used by a long-running service. Expired versions written by other
    processes are not deleted; their paths are returned for a storage administrator to remove.
    """
    versioned_folders = [
        *map(state.versions, STATE_TABLES),
        *[
            versions
            for dir_name in PER_TABLE_DIRS
            for versions in state.all_table_versions(dir_name)
        ],
        *[_daily_summary_versions(state, kind) for kind in DAILY_SUMMARIES],
        _retention_tier_versions(state),
        replica_differences(state),
    ]
    expired = [
        folder
        for versions in versioned_folders
        for folder in versions.superseded(grace)
    ]
    return [folder.path for folder in expired if not folder.discard()]


def _read_unprocessed_events(
    state: StateStore, latest: Folder | None, draft: Folder
) -> DataFrame:
    """Return the events that `latest` has not processed, and mark all as processed in `draft`."""
    events = state.read_arrivals(CHANGE_LOG)
    arrivals = (draft / _PROCESSED).store(events.select(ARRIVAL).distinct())
    if latest:
        new_arrivals = arrivals.join(
            (latest / _PROCESSED).read(arrivals.schema), ARRIVAL, "left_anti"
        )
        events = lookup_join(events, new_arrivals, [ARRIVAL], spread_by="change_id")
    return events.drop(ARRIVAL)


def _daily_summary_versions(state: StateStore, kind: str) -> VersionedFolder:
    return VersionedFolder(state.folder / f"daily_{kind}")


def _retention_tier_versions(state: StateStore) -> VersionedFolder:
    return VersionedFolder(state.folder / "change_history")
