"""Detect inserts, updates and deletes in tables that have no change feed.

The detectors take scanned rows (see `scan_source`) with their read time in `observed_at`, so one
call can process a single poll or many archived polls, across any number of tables. They return
change-log rows. Rows with a null key never produce an event.

Every join and comparison first deduplicates both sides to one row per key. A hot key repeated
millions of times, in a source or in the log, is therefore shuffled only once per task.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.keys import stable_id
from stampwatch.functions.times import seconds_between, timestamp_ntz_literal
from stampwatch.model import DELETE, INSERT, ROW_KEY, SILENT_DELETE_FLAG, UPDATE
from stampwatch.operators.sequences import first_row_per_group
from stampwatch.sources.watch_list import WatchList, is_watched, value_for_table

Watermarks = Mapping[str, datetime | None]


def with_observed_at(df: DataFrame, as_of: datetime) -> DataFrame:
    """Set `observed_at` on scanned rows to the poll time `as_of`."""
    return df.withColumn("observed_at", timestamp_ntz_literal(as_of))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null primary key."""
    return df.where(F.col("row_pk").isNotNull())


def distinct_keys(df: DataFrame) -> DataFrame:
    """Return each table's distinct non-null keys."""
    return drop_null_keys(df).select(*ROW_KEY).distinct()


def select_stored_keys(stored_keys: DataFrame, specs: WatchList) -> DataFrame:
    """Select these tables' keys from the seen keys or snapshot, using scanned-row column names."""
    return stored_keys.where(is_watched(specs)).select(
        F.col("pk_value").alias("row_pk"), "target_table"
    )


def aggregate_unmatched(
    df: DataFrame, other: DataFrame, on: Sequence[str] = ROW_KEY, **aggregations: Column
) -> DataFrame:
    """Aggregate `df` by the join key `on`, keeping only keys that are missing from `other`.

    A single aggregation replaces two `distinct`s and an anti join, and makes matching null-safe.
    """
    return (
        union_by_name([df, other.select(*on, F.lit(True).alias("_matched"))])
        .groupBy(*on)
        .agg(
            F.max("_matched").alias("_matched"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .where(F.isnull("_matched"))
        .drop("_matched")
    )


def insert_window_start(
    specs: WatchList, watermarks: Watermarks, as_of: datetime
) -> Column:
    """Return the start of the insert window for each row's table; see `TableSpec.window_start`."""
    return value_for_table(
        {
            spec.name: timestamp_ntz_literal(
                spec.window_start(watermarks.get(spec.name), as_of)
            )
            for spec in specs
        }
    )


def filter_insert_window(
    df: DataFrame, specs: WatchList, watermarks: Watermarks, as_of: datetime
) -> DataFrame:
    """Keep rows to check for inserts: after the watermark, or in the lookback for fact tables."""
    return df.where(F.col("source_ts") > insert_window_start(specs, watermarks, as_of))


def has_flag(specs_by_flag: Mapping[str, WatchList]) -> Column:
    """Return whether a row's CDC flag exactly matches one configured for its table."""
    condition = F.lit(False)
    for flag, specs in specs_by_flag.items():
        condition |= (F.col("cdc_status") == flag) & is_watched(specs)
    return condition


def filter_flagged_rows(
    df: DataFrame, specs_by_flag: Mapping[str, WatchList]
) -> DataFrame:
    """Keep rows that satisfy `has_flag`, regardless of their age."""
    return df.where(has_flag(specs_by_flag))


def to_change_events(
    df: DataFrame, change_type: Column, *extra_cols: Column
) -> DataFrame:
    """Convert observed rows to the change-log schema. Latency is negative for future timestamps."""
    event_id = stable_id(
        "target_table", "row_pk", change_type, "source_ts", "cdc_status", "observed_at"
    )
    return df.select(
        event_id.alias("change_id"),
        "target_table",
        change_type.alias("change_type"),
        "row_pk",
        F.col("source_ts").alias("source_lastupdateddate"),
        F.col("cdc_status").alias("cdcstatus_observed"),
        "observed_at",
        seconds_between("source_ts", "observed_at").alias("observation_latency_sec"),
        *extra_cols,
    )


def detect_inserts(df: DataFrame, known_keys: DataFrame, specs: WatchList) -> DataFrame:
    """Emit one insert event for each key not in `known_keys`, regardless of its CDC flag.

    Duplicate keys resolve to the first row ordered by `observed_at`, `source_ts`, then flag (nulls
    last). Fact tables have no flag and are logged with `I`.
    """
    distinct_known_keys = known_keys.select(*ROW_KEY).distinct()
    new_rows = _get_first_observations(df, specs).join(
        distinct_known_keys, ROW_KEY, "left_anti"
    )
    return to_change_events(new_rows, F.lit(INSERT))


def _get_first_observations(df: DataFrame, specs: WatchList) -> DataFrame:
    is_fact = is_watched([spec for spec in specs if spec.is_fact])
    observations = drop_null_keys(df).select(
        *ROW_KEY,
        "observed_at",
        "source_ts",
        F.isnull("cdc_status").alias("_unflagged"),
        F.when(is_fact, INSERT).otherwise(F.col("cdc_status")).alias("cdc_status"),
    )
    return first_row_per_group(
        observations, ROW_KEY, ["observed_at", "source_ts", "_unflagged", "cdc_status"]
    )


def inserts_to_seen_keys(inserts: DataFrame) -> DataFrame:
    """Convert inserts to seen-key rows, which prevent them from being reported again."""
    return inserts.select(
        "target_table",
        F.col("row_pk").alias("pk_value"),
        F.col("observed_at").alias("first_seen_at"),
    )


def filter_insert_candidates(
    df: DataFrame, specs: WatchList, as_of: datetime
) -> DataFrame:
    """Keep rows that could fall within an insert window at or after `as_of`.

    For a status table this is every row, since a rebuild can update any row's timestamp. For a fact
    table it is only the rows within the lookback window.
    """
    fact_specs = [spec for spec in specs if spec.is_fact]
    in_lookback = F.col("source_ts") > insert_window_start(fact_specs, {}, as_of)
    return df.where(~is_watched(fact_specs) | in_lookback)


def seed_seen_keys(
    df: DataFrame, seen_keys: DataFrame, specs: WatchList, as_of: datetime
) -> DataFrame:
    """Return the seen-key rows to add so that existing rows are never reported as inserts."""
    missing_keys = aggregate_unmatched(
        drop_null_keys(filter_insert_candidates(df, specs, as_of)),
        select_stored_keys(seen_keys, specs),
    )
    return inserts_to_seen_keys(with_observed_at(missing_keys, as_of))


def logged_flags(specs: WatchList) -> dict[str, WatchList]:
    """Map the update and delete flags to the tables whose polls log them."""
    return {
        flag: [s for s in specs if flag in s.logged_flags] for flag in (UPDATE, DELETE)
    }


def detect_flagged_changes(
    df: DataFrame, changes: DataFrame, specs_by_flag: Mapping[str, WatchList]
) -> DataFrame:
    """Emit one event for each key, CDC flag and source timestamp not yet in the change log.

    Flags persist on source rows, so events must be deduplicated against the log. Timestamp matching
    is null-safe; otherwise every poll would log a row with a null timestamp again. A flagged row
    whose timestamp changes emits a new event.
    """
    logged_changes = changes.select(
        *ROW_KEY,
        F.col("change_type").alias("cdc_status"),
        F.col("source_lastupdateddate").alias("source_ts"),
    )
    new_rows = aggregate_unmatched(
        filter_flagged_rows(drop_null_keys(df), specs_by_flag),
        filter_flagged_rows(logged_changes, specs_by_flag),
        [*ROW_KEY, "cdc_status", "source_ts"],
        observed_at=F.min("observed_at"),
    )
    return to_change_events(new_rows, F.col("cdc_status"))


def detect_updates(df: DataFrame, changes: DataFrame, specs: WatchList) -> DataFrame:
    """Return these tables' flagged updates that are not yet in the change log."""
    return detect_flagged_changes(df, changes, {UPDATE: specs})


def detect_flagged_deletes(
    df: DataFrame, changes: DataFrame, specs: WatchList
) -> DataFrame:
    """Return these tables' unlogged flagged deletes, even for tables whose polls ignore them."""
    return detect_flagged_changes(df, changes, {DELETE: specs})


def compare_key_sets(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return every expected or actual key per `observed_at`, with whether it is `present`.

    `actual` must contain full table scans: any key that was filtered out is reported as absent.
    """
    group_cols = [*ROW_KEY, "observed_at"]
    key_sets = [
        expected.select(*group_cols, F.lit(False).alias("present")),
        drop_null_keys(actual).select(*group_cols, F.lit(True).alias("present")),
    ]
    return (
        union_by_name(key_sets)
        .groupBy(*group_cols)
        .agg(F.max("present").alias("present"))
    )


def has_silent_delete_flag() -> Column:
    """Return whether a change-log row has the silent-delete flag written by sweeps."""
    return F.col("cdcstatus_observed").eqNullSafe(SILENT_DELETE_FLAG)


def is_silent_delete() -> Column:
    """Return whether a change-log row records a hard delete that had no CDC flag in the source."""
    return (F.col("change_type") == DELETE) & has_silent_delete_flag()


def detect_silent_deletes(
    absent_keys: DataFrame, changes: DataFrame, specs: WatchList
) -> DataFrame:
    """Emit a delete event for each key that `compare_key_sets` found absent, at most once ever.

    The deletion time is unknown, so the event's source timestamp and latency are null.
    """
    logged_deletes = changes.where(is_watched(specs) & is_silent_delete())
    new_deletes = aggregate_unmatched(
        absent_keys, logged_deletes, observed_at=F.min("observed_at")
    )
    delete_rows = new_deletes.withColumns(
        {
            "source_ts": timestamp_ntz_literal(None),
            "cdc_status": F.lit(SILENT_DELETE_FLAG),
        }
    )
    return to_change_events(delete_rows, F.lit(DELETE))
