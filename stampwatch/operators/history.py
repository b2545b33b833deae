"""Analyze the change log by row key and by upstream load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions.times import timestamp_ntz_literal
from stampwatch.model import (
    DELETE,
    EVENT_KEY,
    INITIAL_WATERMARK,
    INSERT,
    ROW_KEY,
    UPDATE,
)
from stampwatch.operators.detection import is_silent_delete, drop_null_keys
from stampwatch.operators.joins import salted_join
from stampwatch.sources.watch_list import WatchList, is_watched
from stampwatch.state.folders import materialize

STAMP = "source_lastupdateddate"


def key_lifecycle(changes: DataFrame) -> DataFrame:
    """Summarize each key's change history in one row, counting duplicate events once.

    Ties on `observed_at` for the last change resolve to delete, then update, then insert.
    """
    events = changes.groupBy(*EVENT_KEY).agg(
        F.min("observed_at").alias("observed_at"), (F.count("*") - 1).alias("repeats")
    )
    change_type = F.col("change_type")
    observed_at = F.col("observed_at")
    age = timestamp_ntz_literal(INITIAL_WATERMARK) - observed_at
    precedence = (
        F.when(change_type == DELETE, 0)
        .when(change_type == UPDATE, 1)
        .when(change_type == INSERT, 2)
    )
    lifecycles = events.groupBy(*ROW_KEY).agg(
        F.count("*").alias("event_count"),
        F.sum("repeats").alias("repeat_count"),
        F.count_if(change_type == UPDATE).alias("update_count"),
        F.min(F.when(change_type == INSERT, observed_at)).alias("inserted_at"),
        F.max(F.when(change_type == DELETE, observed_at)).alias("deleted_at"),
        F.min_by(
            change_type, F.struct(age, precedence.otherwise(3), change_type)
        ).alias("last_change_type"),
        F.max(observed_at).alias("last_observed_at"),
    )
    return lifecycles.select("target_table", *lifecycles.drop("target_table").columns)


def bulk_restamps(changes: DataFrame, factor: float = 10) -> DataFrame:
    """Find upstream loads that updated more than `factor` times their table's median key count.

    A load is the set of updates that share a source timestamp. `relogged_keys` counts the keys
    that an earlier load also updated.
    """
    load_columns = ["target_table", STAMP]
    updates = changes.where((F.col("change_type") == UPDATE) & F.isnotnull(STAMP))
    load_keys = updates.groupBy(*ROW_KEY, STAMP).agg(
        F.min("observed_at").alias("observed_at")
    )
    first_updates = updates.groupBy(*ROW_KEY).agg(
        F.min(STAMP).alias(STAMP), F.lit(True).alias("debut")
    )
    key_count = F.count_if(F.isnull("debut"))
    loads = materialize(
        union_by_name([load_keys, first_updates])
        .groupBy(*load_columns)
        .agg(
            key_count.alias("key_count"),
            (key_count - F.count("debut")).alias("relogged_keys"),
            F.min("observed_at").alias("first_observed_at"),
        )
    )
    # The median buffers one entry per distinct count, and n rows yield at most sqrt(2n) of those.
    medians = loads.groupBy("target_table").agg(
        F.median("key_count").alias("median_key_count")
    )
    return (
        salted_join(loads, medians, ["target_table"], spread_by=STAMP)
        .where(F.col("key_count") > factor * F.col("median_key_count"))
        .select(
            *load_columns,
            "key_count",
            "median_key_count",
            "relogged_keys",
            "first_observed_at"
        )
    )


def zombie_rows(rows: DataFrame, changes: DataFrame, specs: WatchList) -> DataFrame:
    """Find keys that were logged as deleted but are still active in the source.

    These keys are already recorded as seen, so polling will never report them as reinserted.
    """
    active_keys = (
        drop_null_keys(rows)
        .where(~F.col("cdc_status").eqNullSafe(DELETE))
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("live_rows"), F.max("source_ts").alias("source_ts"))
    )
    is_silent = is_silent_delete()
    delete_kind = (
        F.when(F.bool_and(is_silent), "silent")
        .when(F.bool_or(is_silent), "both")
        .otherwise("flagged")
    )
    deleted_keys = (
        changes.where(is_watched(specs) & (F.col("change_type") == DELETE))
        .groupBy(*ROW_KEY)
        .agg(F.max("observed_at").alias("deleted_at"), delete_kind.alias("delete_kind"))
    )
    return active_keys.join(deleted_keys, ROW_KEY).select(
        "target_table", "row_pk", "live_rows", "source_ts", "deleted_at", "delete_kind"
    )
