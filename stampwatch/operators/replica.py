"""Export validation, drift measurement and incremental refresh for replicas of watched tables.

A replica has its source's key and timestamp columns, plus `loaded_at`. The timestamp may be an
ISO string.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions import named_column
from stampwatch.functions.keys import all_not_null, key_string, row_hash
from stampwatch.functions.times import (
    parse_iso_timestamp,
    seconds_between,
    timestamp_ntz_literal,
)
from stampwatch.model import DELETE
from stampwatch.operators.detection import drop_null_keys
from stampwatch.operators.joins import lookup_join, sparse_salted_join
from stampwatch.operators.sequences import last_row_per_group
from stampwatch.sources.scan import scan_source
from stampwatch.sources.watch_list import TableSpec, is_watched
from stampwatch.state.folders import PersistFn

ACCEPTED = "accepted"

# Bitmask recording which sides contain a row or value.
_SOURCE, _REPLICA, _BOTH = 1, 2, 3


def validate_export(export: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the parsed `stamp_utc` and a validation `outcome`: null_key, bad_stamp or accepted."""
    outcome = (
        F.when(
            ~all_not_null([named_column(name) for name in spec.key_columns]), "null_key"
        )
        .when(F.isnull("stamp_utc"), "bad_stamp")
        .otherwise(ACCEPTED)
    )
    parsed = export.withColumn(
        "stamp_utc", parse_iso_timestamp(named_column(spec.ts_col))
    )
    return parsed.withColumn("outcome", outcome)


def replica_drift(source: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row of drift metrics comparing source and replica by each key's latest timestamp.

    A key present in both is `unknown` if either side has no parseable timestamp for it.
    """
    spec_without_status = TableSpec(spec.name, spec.key, spec.ts_col)
    side_dfs = [
        drop_null_keys(scan_source(df, spec_without_status)).select(
            "row_pk",
            F.lit(True).alias(f"in_{side}"),
            F.col("source_ts").alias(f"{side}_ts"),
        )
        for side, df in {"source": source, "replica": replica}.items()
    ]
    agg_cols = ["in_source", "in_replica", "source_ts", "replica_ts"]
    per_key = (
        union_by_name(side_dfs)
        .groupBy("row_pk")
        .agg(*[F.max(name).alias(name) for name in agg_cols])
    )
    count_conditions = {
        "source_keys": "in_source",
        "replica_keys": "in_replica",
        "missing_keys": "in_replica IS NULL",
        "extra_keys": "in_source IS NULL",
        "outdated_keys": "replica_ts < source_ts",
        "ahead_keys": "replica_ts > source_ts",
        "current_keys": "replica_ts = source_ts",
        "unknown_keys": "in_source AND in_replica AND (source_ts IS NULL OR replica_ts IS NULL)",
    }
    return per_key.agg(
        *[
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in count_conditions.items()
        ],
        seconds_between(F.max("replica_ts"), F.max("source_ts")).alias(
            "freshness_gap_sec"
        ),
    )


def plan_refresh(
    source: DataFrame,
    replica: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    content_cols: Sequence[str],
) -> DataFrame:
    """Return the per-key result of merging the changes logged since the replica's last load.

    Only keys in the change log are affected: they are upserted from their active source row, or
    deleted. `action` is inserted, updated or kept, or null for a key absent after the merge.
    `in_sync` is false where the log missed a change, leaving the replica out of sync.
    Duplicate keys resolve to the latest row, then the greatest by `content_cols` in the given order.
    """
    key_cols = list(spec.key_columns)
    has_key = all_not_null(key_cols)
    content_struct = F.struct(*map(named_column, content_cols))
    latest_replica = last_row_per_group(
        replica.where(has_key).select(
            *key_cols, "loaded_at", content_struct.alias("_old")
        ),
        key_cols,
        ["loaded_at", "_old"],
    )
    is_active = (
        F.lit(True)
        if spec.is_fact
        else ~named_column(spec.status_col).eqNullSafe(DELETE)
    )
    source_versions = source.where(has_key & is_active).select(
        *key_cols,
        named_column(spec.ts_col).alias("_stamp"),
        content_struct.alias("_new"),
    )
    latest_source = last_row_per_group(source_versions, key_cols, ["_stamp", "_new"])

    changed_keys = (
        _filter_since_last_load(changes, replica, spec)
        .groupBy(F.col("row_pk").alias("_row_pk"))
        .agg(F.max("observed_at").alias("_changed_at"))
    )
    joined = latest_replica.join(latest_source, key_cols, "full")
    per_key = joined.join(
        changed_keys, key_string(*key_cols) == F.col("_row_pk"), "left"
    )

    is_changed = F.isnotnull("_changed_at")
    merged = F.when(is_changed, F.col("_new")).otherwise(F.col("_old"))
    action = (
        F.when(~is_changed, "kept")
        .when(F.isnull("_old"), "inserted")
        .otherwise("updated")
    )
    return per_key.select(
        *key_cols,
        *[merged[name].alias(name) for name in content_cols],
        F.coalesce("_changed_at", "loaded_at").alias("loaded_at"),
        F.when(merged.isNotNull(), action).alias("action"),
        merged.eqNullSafe(F.col("_new")).alias("in_sync"),
    )


def get_shared_content_columns(
    source: DataFrame, replica: DataFrame, spec: TableSpec
) -> list[str]:
    """Return the shared column names, lowercased and sorted, excluding keys and load metadata.

    A status table's timestamp and status flag are load metadata, but a fact table's event time
    is content.
    """
    metadata_cols = [] if spec.is_fact else [spec.ts_col, spec.status_col]
    excluded_cols = [*spec.key_columns, *metadata_cols, "loaded_at"]
    shared_cols = {name.lower() for name in source.columns} & {
        name.lower() for name in replica.columns
    }
    return sorted(shared_cols - {name.lower() for name in excluded_cols})


def reconcile(
    source: DataFrame,
    replica: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    persist: PersistFn,
) -> DataFrame:
    """Return the keys whose distinct rows differ between source and replica.

    The columns from `get_shared_content_columns` are compared exactly, using 64-bit hashes.
    `difference` is missing, extra or changed. For changed keys, `changed_columns` lists the columns
    whose value sets differ. `logged` indicates whether an incremental refresh would affect the key.
    """
    content_cols = get_shared_content_columns(source, replica, spec)
    row_pk = key_string(*map(named_column, spec.key_columns)).alias("row_pk")
    value_cols = {
        f"value_{i}": named_column(name) for i, name in enumerate(content_cols)
    }
    combined = union_by_name(
        df.select(
            row_pk,
            F.lit(side).alias("sides"),
            *[v.alias(n) for n, v in value_cols.items()],
        )
        for side, df in {_SOURCE: source, _REPLICA: replica}.items()
    )
    # One hash per column, followed by a hash of the whole row.
    hashes = F.array(
        *[row_hash([name]) for name in value_cols], row_hash(list(value_cols))
    ).alias("hashes")
    sides_mask = F.bit_or("sides").alias("sides")
    in_both = F.col("sides") == _BOTH
    versions = persist(
        drop_null_keys(combined).groupBy("row_pk", hashes).agg(sides_mask)
    )
    mismatched_keys = persist(versions.where(~in_both).select("row_pk").distinct())
    column_name = F.get(F.lit(content_cols).cast("array<string>"), F.col("place"))
    diffs = (
        lookup_join(
            versions,
            mismatched_keys,
            ["row_pk"],
            "hashes",
            otherwise=sparse_salted_join,
        )
        .select("row_pk", "sides", F.posexplode("hashes").alias("place", "hash"))
        .groupBy("row_pk", "place", "hash")
        .agg(sides_mask)
        .groupBy("row_pk")
        .agg(
            sides_mask,
            F.sort_array(F.collect_set(F.when(~in_both, column_name))).alias("columns"),
        )
    )
    logged_keys = _filter_since_last_load(changes, replica, spec).select(
        "row_pk", F.lit(True).alias("logged")
    )
    missing_or_extra = F.when(F.col("sides") == _SOURCE, "missing").otherwise("extra")
    return diffs.join(logged_keys.distinct(), "row_pk", "left").select(
        F.lit(spec.name).alias("target_table"),
        "row_pk",
        F.when(in_both, "changed").otherwise(missing_or_extra).alias("difference"),
        F.when(in_both, F.array_join("columns", ",")).alias("changed_columns"),
        F.isnotnull("logged").alias("logged"),
    )


def summarize_swap(
    old_replica: DataFrame, new_replica: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row comparing a replica's row counts and keys before and after a full reload."""
    spec_without_status = TableSpec(
        spec.name, spec.key, spec.ts_col, stamp_zone=spec.stamp_zone
    )
    combined = union_by_name(
        [
            scan_source(old_replica, spec_without_status).select(
                "row_pk", F.lit(False).alias("new")
            ),
            scan_source(new_replica, spec_without_status).withColumn(
                "new", F.lit(True)
            ),
        ]
    )
    per_key = combined.groupBy("row_pk").agg(
        F.count_if(~F.col("new")).alias("before"),
        F.count_if("new").alias("after"),
        F.max("source_ts").alias("source_ts"),
    )
    return per_key.agg(
        F.lit(spec.name).alias("target_table"),
        F.expr("nvl(sum(before), 0) AS rows_before"),
        F.expr("nvl(sum(after), 0) AS rows_after"),
        F.expr("count(row_pk) FILTER (WHERE before = 0) AS keys_added"),
        F.expr("count(row_pk) FILTER (WHERE after = 0) AS keys_removed"),
        F.max("source_ts").alias("max_source_ts"),
    )


def _filter_since_last_load(
    changes: DataFrame, replica: DataFrame, spec: TableSpec
) -> DataFrame:
    last_loaded_at = replica.agg(
        F.coalesce(F.max("loaded_at"), timestamp_ntz_literal(datetime.min))
    ).scalar()
    return changes.where(is_watched([spec]) & (F.col("observed_at") > last_loaded_at))
