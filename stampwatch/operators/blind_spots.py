"""Reports on changes that polling misses: late arrivals, duplicate keys and unlogged deletes."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.times import seconds_between, timestamp_ntz_literal
from stampwatch.model import DELETE, ROW_KEY
from stampwatch.operators.detection import (
    Watermarks,
    insert_window_start,
    drop_null_keys,
    select_stored_keys,
    aggregate_unmatched,
)
from stampwatch.operators.heartbeats import build_poll_schedule
from stampwatch.sources.scan import scan_source
from stampwatch.sources.watch_list import (
    TableSpec,
    WatchList,
    is_watched,
    value_for_table,
)

CANDIDATE_WINDOWS_SEC = (0, 60, 3600, 86400, 604800)


def _find_unseen_keys(
    source_df: DataFrame, seen_keys: DataFrame, specs: WatchList
) -> DataFrame:
    """Return each source key missing from `seen_keys`, with its latest source timestamp."""
    return aggregate_unmatched(
        drop_null_keys(source_df),
        select_stored_keys(seen_keys, specs),
        source_ts=F.max("source_ts"),
    )


def late_arrivals(
    source_df: DataFrame,
    seen_keys: DataFrame,
    specs: WatchList,
    watermarks: Watermarks,
    as_of: datetime,
) -> DataFrame:
    """Return unseen keys that have no row in the insert window, so no poll will log them.

    Fact table history from before the initial seed is deliberately excluded and is not late.
    """
    fact_specs = {spec.name: spec for spec in specs if spec.is_fact}
    is_fact = is_watched(list(fact_specs.values()))
    seed_times = (
        seen_keys.where(is_fact)
        .groupBy("target_table")
        .agg(F.min("first_seen_at"))
        .collect()
    )
    watched_since = value_for_table(
        {
            name: timestamp_ntz_literal(fact_specs[name].window_start(None, seeded_at))
            for name, seeded_at in seed_times
        }
    )
    source_ts = F.col("source_ts")
    unseen_df = _find_unseen_keys(
        source_df.where(~is_fact | (source_ts > watched_since)), seen_keys, specs
    )
    return (
        unseen_df.withColumn(
            "window_start", insert_window_start(specs, watermarks, as_of)
        )
        .where(source_ts.isNull() | (source_ts <= F.col("window_start")))
        .select(
            "target_table",
            "row_pk",
            "source_ts",
            "window_start",
            seconds_between("source_ts", "window_start").alias("behind_sec"),
        )
    )


def window_sizing(
    source_df: DataFrame,
    seen_keys: DataFrame,
    specs: WatchList,
    watermarks: Watermarks,
    as_of: datetime,
    windows_sec: Sequence[int] = CANDIDATE_WINDOWS_SEC,
) -> DataFrame:
    """Count the rows scanned and unseen keys detected for each table and candidate insert window.

    All windows are computed in one aggregation, so adding more causes no extra scans or shuffles.
    """
    is_key = F.col("is_key")

    def build_window_metrics(window_sec):
        lookback = timedelta(seconds=window_sec)
        window_start = value_for_table(
            {
                s.name: timestamp_ntz_literal(
                    s.window_start(watermarks.get(s.name), as_of, lookback)
                )
                for s in specs
            }
        )
        in_window = F.col("source_ts") > window_start
        return F.struct(
            F.lit(window_sec).cast("long").alias("window_sec"),
            F.count_if(~is_key & in_window).alias("rows_in_window"),
            F.count_if(is_key & in_window).alias("keys_caught"),
            (F.count_if(is_key) - F.count_if(is_key & in_window)).alias("keys_missed"),
        )

    input_dfs = [
        source_df.withColumn("is_key", F.lit(False)),
        _find_unseen_keys(source_df, seen_keys, specs).withColumn(
            "is_key", F.lit(True)
        ),
        build_poll_schedule(source_df.sparkSession, specs, as_of),
    ]
    return (
        union_by_name(input_dfs)
        .groupBy("target_table")
        .agg(F.array(*map(build_window_metrics, windows_sec)).alias("windows"))
        .select("target_table", F.inline("windows"))
    )


def duplicate_key_losses(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Count, per UTC day, fact events that are never logged because they reuse an earlier key.

    Exact duplicate rows count as one event. Rows with a null key or timestamp are excluded.
    """

    def scan_valid_rows(df):
        return drop_null_keys(scan_source(df, spec)).where(F.isnotnull("source_ts"))

    events_df = scan_valid_rows(source.distinct()).withColumn("is_event", F.lit(True))
    first_events_df = (
        scan_valid_rows(source)
        .groupBy("row_pk")
        .agg(F.min("source_ts").alias("source_ts"))
    )
    event_count = F.count("is_event")
    daily_df = (
        union_by_name([events_df, first_events_df])
        .groupBy(F.to_date("source_ts").alias("event_day"))
        .agg(
            event_count.alias("event_count"),
            (event_count - F.count_if(F.isnull("is_event"))).alias("hidden_count"),
        )
    )
    return daily_df.withColumn(
        "miss_rate", F.col("hidden_count") / F.col("event_count")
    )


def delete_coverage(
    source_df: DataFrame, seen_keys: DataFrame, changes: DataFrame, specs: WatchList
) -> DataFrame:
    """Count, per table, all known keys, the deleted keys, and the deletes that were never logged.

    Use this to decide where to enable `flagged_deletes` or `sweep`; no snapshot is required.
    A key is `flagged` (soft-deleted) if all of its rows are flagged D, and `vanished`
    (hard-deleted) if it was seen before but has no rows in the source.
    """
    logged_deletes_df = changes.where(
        is_watched(specs) & (F.col("change_type") == DELETE)
    )
    key_dfs = [
        drop_null_keys(source_df).withColumn(
            "flagged", F.col("cdc_status").eqNullSafe(DELETE)
        ),
        select_stored_keys(seen_keys, specs).withColumn("seen", F.lit(True)),
        logged_deletes_df.select(*ROW_KEY, F.lit(True).alias("logged")),
    ]
    key_status_df = (
        union_by_name(key_dfs)
        .groupBy(*ROW_KEY)
        .agg(*[F.min(name).alias(name) for name in ("flagged", "seen", "logged")])
        .where("seen OR flagged IS NOT NULL")
    )
    counts_df = key_status_df.groupBy("target_table").agg(
        F.count("*").alias("known_keys"),
        F.expr("count_if(flagged) AS flagged_keys"),
        F.expr("count_if(flagged AND logged IS NULL) AS unlogged_flagged_keys"),
        F.expr("count_if(flagged IS NULL) AS vanished_keys"),
        F.expr(
            "count_if(flagged IS NULL AND logged IS NULL) AS unlogged_vanished_keys"
        ),
    )
    unlogged_share = F.expr(
        "(unlogged_flagged_keys + unlogged_vanished_keys) / known_keys"
    )
    return counts_df.withColumn("unlogged_share", unlogged_share)
