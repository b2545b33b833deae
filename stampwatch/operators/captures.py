"""Diff consecutive full captures of a table by content hash rather than CDC flag or timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.functions import named_column
from stampwatch.functions.keys import all_not_null, row_hash
from stampwatch.operators.joins import lookup_join
from stampwatch.sources.watch_list import TableSpec
from stampwatch.state.folders import materialize

CAPTURED_AT = "captured_at"


def get_content_columns(captures: DataFrame, spec: TableSpec) -> list[str]:
    """Return all columns except the key, source timestamp, CDC flag and capture time."""
    metadata_cols = [*spec.key_columns, spec.ts_col, spec.status_col, CAPTURED_AT]
    excluded_cols = {name.lower() for name in metadata_cols if name}
    return [name for name in captures.columns if name.lower() not in excluded_cols]


def _build_key_history(
    captures: DataFrame, spec: TableSpec, content: Sequence[str] | None
) -> DataFrame:
    """Return the current and previous timestamp and content hash for each key and capture.

    A key's content is the set of its distinct rows. Its content hash is the XOR of their 128-bit
    hashes, so only hashes are shuffled and no task has to collect all rows of a key.
    """
    key_cols = [named_column(name) for name in spec.key_columns]
    content_cols = [
        named_column(name) for name in content or get_content_columns(captures, spec)
    ]
    keyed_rows = captures.where(all_not_null(key_cols))
    distinct_rows = keyed_rows.groupBy(
        *key_cols,
        CAPTURED_AT,
        row_hash(content_cols, 1).alias("_high"),
        row_hash(content_cols, 2).alias("_low"),
    ).agg(F.max(named_column(spec.ts_col)).alias("_stamp"))
    key_states = distinct_rows.groupBy(*key_cols, CAPTURED_AT).agg(
        F.max("_stamp").alias("_stamp"),
        F.expr("(bit_xor(_high) AS high, bit_xor(_low) AS low)").alias("_content"),
    )
    # Partitions of both windows stay small: at most one row per capture.
    key_window = Window.partitionBy(*key_cols).orderBy(CAPTURED_AT)
    capture_window = Window.orderBy(CAPTURED_AT)
    capture_times = captures.select(CAPTURED_AT).distinct()
    capture_timeline = capture_times.withColumns(
        {
            "prev_captured_at": F.lag(CAPTURED_AT).over(capture_window),
            "next_captured_at": F.lead(CAPTURED_AT).over(capture_window),
        }
    )
    key_history = key_states.withColumns(
        {
            "_last_seen": F.lag(CAPTURED_AT).over(key_window),
            "_next_seen": F.lead(CAPTURED_AT).over(key_window),
            "_old_stamp": F.lag("_stamp").over(key_window),
            "_old_content": F.lag("_content").over(key_window),
        }
    )
    return lookup_join(
        key_history,
        materialize(capture_timeline),
        [CAPTURED_AT],
        spread_by=F.struct(*key_cols),
    )


def _classify_key_transition() -> Column:
    """Classify how a key from `_build_key_history` changed since the previous capture."""
    same_timestamp = F.col("_stamp").eqNullSafe(F.col("_old_stamp"))
    same_content = F.col("_content") == F.col("_old_content")
    return (
        F.when(F.isnull("_last_seen"), "appeared")
        .when(F.col("_last_seen") < F.col("prev_captured_at"), "returned")
        .when(same_timestamp & same_content, "unchanged")
        .when(same_timestamp, "silent_edit")
        .when(same_content, "restamped")
        .otherwise("updated")
    )


def detect_content_changes(
    captures: DataFrame, spec: TableSpec, content: Sequence[str] | None = None
) -> DataFrame:
    """Return keys whose content changed between consecutive captures while their timestamp did not.

    Polling cannot detect these updates. `content` lists the columns to compare and defaults to the
    result of `get_content_columns`.
    """

    def to_hex(hash_col):
        return F.format_string("%016x%016x", f"{hash_col}.high", f"{hash_col}.low")

    silent_edits = _build_key_history(captures, spec, content).where(
        _classify_key_transition() == "silent_edit"
    )
    return silent_edits.select(
        *map(named_column, spec.key_columns),
        CAPTURED_AT,
        "prev_captured_at",
        F.col("_stamp").alias(spec.ts_col),
        to_hex("_old_content").alias("old_hash"),
        to_hex("_content").alias("new_hash"),
    )


def capture_transitions(
    captures: DataFrame, spec: TableSpec, content: Sequence[str] | None = None
) -> DataFrame:
    """Count keys by transition type between consecutive captures.

    The regular types are `appeared`, `returned`, `vanished`, `unchanged` and `updated`. Two more
    measure timestamp reliability: `restamped` (only the timestamp changed) and `silent_edit` (only
    the content changed).
    """

    def build_transition(captured_at_col, transition_type):
        return F.struct(
            F.col(captured_at_col).alias(CAPTURED_AT),
            transition_type.alias("transition"),
        )

    missing_from_next = ~F.col("_next_seen").eqNullSafe(F.col("next_captured_at"))
    transitions = F.array(
        build_transition(
            CAPTURED_AT,
            F.when(F.isnotnull("prev_captured_at"), _classify_key_transition()),
        ),
        build_transition("next_captured_at", F.when(missing_from_next, "vanished")),
    )
    return (
        _build_key_history(captures, spec, content)
        .select(F.inline(transitions))
        .where(F.isnotnull("transition"))
        .groupBy(CAPTURED_AT, "transition")
        .agg(F.count("*").alias("key_count"))
    )
