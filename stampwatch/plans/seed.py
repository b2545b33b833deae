"""Seed job: record a baseline so that polls report only subsequent changes."""

from datetime import datetime

from pyspark.sql import DataFrame

from stampwatch.model import SEEN_PKS, WATERMARK_STATE
from stampwatch.operators.detection import seed_seen_keys
from stampwatch.operators.heartbeats import init_watermarks
from stampwatch.plans.sweep import replace_key_snapshot
from stampwatch.session import run_concurrently
from stampwatch.sources.scan import scan_watch_set
from stampwatch.sources.watch_list import WatchList
from stampwatch.state.store import POLLER, SWEEPER, StateStore


def seed(specs: WatchList, state: StateStore, as_of: datetime) -> None:
    """Baseline the watched tables so that their existing rows are not reported as inserts.

    Adds any missing seen keys and watermarks, and replaces the key snapshots of the swept tables.
    No events or runs are logged. Rerun it after adding tables to the watch list.
    """
    seed_from_rows(scan_watch_set(state.spark, specs), specs, state, as_of)


def seed_from_rows(
    rows: DataFrame, specs: WatchList, state: StateStore, as_of: datetime
) -> None:
    """Run `seed` on rows that have already been scanned.

    Watermarks are written last, because a table with a watermark is considered seeded.
    """
    swept_specs = [spec for spec in specs if spec.sweep]
    with state.turn(POLLER, SWEEPER) as state:
        missing_keys = seed_seen_keys(
            rows, state.read(SEEN_PKS, of=specs), specs, as_of
        )
        run_concurrently(
            lambda: state.append(SEEN_PKS, missing_keys),
            lambda: replace_key_snapshot(rows, swept_specs, state, as_of),
        )
        state.append(
            WATERMARK_STATE, init_watermarks(state.read(WATERMARK_STATE), specs, as_of)
        )
