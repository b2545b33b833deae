"""Compute heartbeats (table freshness metrics) and maintain the watermarks derived from them."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwatch.frames import create_local_df, union_by_name
from stampwatch.functions import ColumnOrName, as_column
from stampwatch.functions.keys import stable_id
from stampwatch.functions.times import (
    to_naive_utc,
    seconds_between,
    shift_timestamp,
    timestamp_ntz_literal,
)
from stampwatch.model import (
    DELETE,
    HEARTBEAT_LOG,
    INITIAL_WATERMARK,
    INSERT,
    MISSED_WINDOW_SEC,
    TEXT,
    TIME,
    UPDATE,
    WATERMARK_STATE,
    build_schema,
)
from stampwatch.operators.sequences import last_row_per_group
from stampwatch.sources.watch_list import WatchList, is_watched, value_for_table

HEARTBEAT_ORDER = ["observed_at", "heartbeat_id"]
WATERMARK_KEY = ["target_table", "watermark_column"]

POLLS_SCHEMA = build_schema(target_table=TEXT, observed_at=TIME)

_FLAG_COUNTS = {"cdc_i_count": INSERT, "cdc_u_count": UPDATE, "cdc_d_count": DELETE}


def build_poll_schedule(
    spark: SparkSession, specs: WatchList, *poll_times: datetime
) -> DataFrame:
    """Return one row per watched table and poll time."""
    rows = [
        (spec.name, to_naive_utc(poll_time))
        for spec in specs
        for poll_time in poll_times
    ]
    return create_local_df(spark, rows, POLLS_SCHEMA).coalesce(1)


def compute_heartbeats(
    rows: DataFrame, specs: WatchList, polls: DataFrame | None = None
) -> DataFrame:
    """Aggregate the observed rows into one heartbeat log row per table and `observed_at`.

    All rows are counted, including duplicates, null keys and deletes. An optional `weight` column
    gives the number of source rows each row represents. Every entry in `polls` produces a
    heartbeat, even if its table was empty.
    """
    if "weight" not in rows.columns:
        rows = rows.withColumn("weight", F.lit(1))
    if polls is not None:
        rows = union_by_name([rows, polls.withColumn("weight", F.lit(0))])
    has_cdc_flags = is_watched([spec for spec in specs if not spec.is_fact])

    def count_flagged_rows(flag):
        flagged_weight = F.when(F.col("cdc_status") == flag, F.col("weight")).otherwise(
            0
        )
        return F.when(has_cdc_flags, F.sum(flagged_weight))

    metrics = rows.groupBy("target_table", "observed_at").agg(
        F.max("source_ts").alias("max_source_ts"),
        F.sum("weight").alias("row_count"),
        *[count_flagged_rows(flag).alias(name) for name, flag in _FLAG_COUNTS.items()],
    )
    heartbeats = metrics.withColumns(
        {
            "heartbeat_id": stable_id("target_table", "observed_at"),
            "source_ts_column": _watermark_column_name(specs),
            "staleness_sec": seconds_between("max_source_ts", "observed_at"),
        }
    )
    return heartbeats.select(*HEARTBEAT_LOG.columns)


def is_missed_window(
    max_source_ts: ColumnOrName,
    watermark: ColumnOrName,
    threshold_sec: int = MISSED_WINDOW_SEC,
) -> Column:
    """Check whether the latest source timestamp is more than `threshold_sec` past the watermark.

    A jump that large means a refresh may have been missed. The comparison includes fractional
    seconds and is false if either timestamp is null.
    """
    cutoff = shift_timestamp(watermark, timedelta(seconds=threshold_sec))
    return (as_column(max_source_ts) > cutoff).eqNullSafe(True)


def filter_watched_watermarks(watermarks: DataFrame, specs: WatchList) -> DataFrame:
    """Return at most one `mark` per watched table, for its configured watermark column."""
    return (
        watermarks.where(
            is_watched(specs)
            & (F.col("watermark_column") == _watermark_column_name(specs))
        )
        .groupBy("target_table")
        .agg(F.max("last_seen_at").alias("mark"))
    )


def collect_watermarks(
    watermarks: DataFrame, specs: WatchList
) -> dict[str, datetime | None]:
    """Collect the watched tables' watermarks, for use as literals in predicate pushdown."""
    return {
        row.target_table: row.mark
        for row in filter_watched_watermarks(watermarks, specs).collect()
    }


def lookup_watermark(
    rows: DataFrame, watermarks: DataFrame, specs: WatchList
) -> DataFrame:
    """Add each row's table watermark as `mark`, or null. Broadcasts at most one row per spec."""
    table_watermarks = filter_watched_watermarks(watermarks, specs).select(
        "target_table", "mark"
    )
    return rows.join(F.broadcast(table_watermarks), "target_table", "left")


def init_watermarks(
    watermarks: DataFrame, specs: WatchList, as_of: datetime
) -> DataFrame:
    """Return initial watermarks for tables that have no row yet for their watermark column."""
    initial_rows = [
        (s.name, s.mark_column, None, INITIAL_WATERMARK, to_naive_utc(as_of))
        for s in specs
    ]
    initial_df = create_local_df(
        watermarks.sparkSession, initial_rows, WATERMARK_STATE.schema
    ).coalesce(1)
    return initial_df.join(
        watermarks.where(is_watched(specs)), WATERMARK_KEY, "left_anti"
    )


def advance_watermarks(
    watermarks: DataFrame, heartbeats: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Upsert the latest heartbeat per table and watermark column, and return all watermarks.

    A watermark moves backwards if its source does, but is unchanged if `max_source_ts` is null.
    `action` is `inserted`, `updated` or `kept`. For upserted rows, `updated_at` is `as_of` if
    given, otherwise the heartbeat's `observed_at`.
    """
    keyed_heartbeats = heartbeats.withColumnRenamed(
        "source_ts_column", "watermark_column"
    )
    latest_heartbeats = last_row_per_group(
        keyed_heartbeats.select(*WATERMARK_KEY, *HEARTBEAT_ORDER, "max_source_ts"),
        WATERMARK_KEY,
        HEARTBEAT_ORDER,
    )
    has_source_ts = F.col("max_source_ts").isNotNull()
    updated_at = F.col("observed_at") if as_of is None else timestamp_ntz_literal(as_of)
    action = (
        F.when(~has_source_ts, "kept")
        .when(F.col("_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        watermarks.withColumn("_stored", F.lit(True))
        .join(latest_heartbeats.where(has_source_ts), WATERMARK_KEY, "full")
        .select(
            *WATERMARK_KEY,
            "last_seen_max_value",
            F.coalesce("max_source_ts", "last_seen_at").alias("last_seen_at"),
            F.when(has_source_ts, updated_at)
            .otherwise(F.col("updated_at"))
            .alias("updated_at"),
            action.alias("action"),
        )
    )


def _watermark_column_name(specs: WatchList) -> Column:
    return value_for_table({spec.name: F.lit(spec.mark_column) for spec in specs})
