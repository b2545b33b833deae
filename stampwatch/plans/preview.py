"""Dry runs that show what the next poll and sweep would log, without writing to the state.

Each function takes the scanned rows of the given tables and a `read` function for state tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.model import CHANGE_LOG, DELETE, PK_SNAPSHOT, WATERMARK_STATE
from stampwatch.operators import detection
from stampwatch.operators.heartbeats import collect_watermarks
from stampwatch.plans.poll import (
    preaggregate_source_rows,
    find_changes,
    unlogged_inserts,
    unseen_keys,
)
from stampwatch.session import run_concurrently
from stampwatch.sources.watch_list import WatchList, is_watched
from stampwatch.state.folders import materialize, scratch_space
from stampwatch.state.store import TableReader


def pending_inserts(
    rows: DataFrame, read: TableReader, specs: WatchList, as_of: datetime
) -> DataFrame:
    """Return the inserts that a poll at `as_of` would log."""
    watermarks = collect_watermarks(read(WATERMARK_STATE), specs)
    with scratch_space(rows.sparkSession) as persist:
        window = persist(detection.filter_insert_window(rows, specs, watermarks, as_of))
        unseen = materialize(
            unseen_keys(detection.with_observed_at(window, as_of), specs, read)
        )
    return unlogged_inserts(unseen, specs, read)


def pending_silent_deletes(
    rows: DataFrame, read: TableReader, specs: WatchList, as_of: datetime
) -> DataFrame:
    """Return the deletes that a sweep at `as_of` would log."""
    sweep_specs = [spec for spec in specs if spec.sweep]
    expected_keys = detection.with_observed_at(
        detection.select_stored_keys(read(PK_SNAPSHOT, of=sweep_specs), sweep_specs),
        as_of,
    )
    current_rows = detection.with_observed_at(
        rows.where(is_watched(sweep_specs)), as_of
    )
    missing_keys = detection.compare_key_sets(expected_keys, current_rows).where(
        ~F.col("present")
    )
    logged_deletes = read(CHANGE_LOG, of=sweep_specs, change_types=[DELETE])
    return detection.detect_silent_deletes(missing_keys, logged_deletes, sweep_specs)


def pending_events(
    rows: DataFrame, read: TableReader, specs: WatchList, as_of: datetime
) -> DataFrame:
    """Return all events that a poll and a sweep at `as_of` would log.

    Like the real jobs, this reads each source once, plus a key-only scan of each swept table.
    """

    def preview_poll():
        watermarks = collect_watermarks(read(WATERMARK_STATE), specs)
        with scratch_space(rows.sparkSession) as persist:
            aggregated_rows = detection.with_observed_at(
                persist(preaggregate_source_rows(rows, specs, watermarks, as_of)), as_of
            )
            window = detection.filter_insert_window(
                aggregated_rows, specs, watermarks, as_of
            )
            return find_changes(
                aggregated_rows, window, specs, read, materialize
            ).events

    def preview_sweep():
        return materialize(pending_silent_deletes(rows, read, specs, as_of))

    return union_by_name(run_concurrently(preview_poll, preview_sweep))
