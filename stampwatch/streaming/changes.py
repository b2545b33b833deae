"""Change detection on streams that may contain out-of-order and duplicate rows.

These jobs aggregate first instead of using `dropDuplicates`, which shuffles every duplicate of a
key to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stampwatch.frames import union_by_name
from stampwatch.functions.times import Clock, utc_now
from stampwatch.model import (
    SLA_BREACH_SEC,
    CHANGE_LOG,
    EVENT_KEY,
    INSERT,
    ROW_KEY,
    TEXT,
    TIME,
    build_schema,
)
from stampwatch.operators import detection
from stampwatch.operators.joins import prefilter_history
from stampwatch.operators.latency import filter_latency_breaches
from stampwatch.session import run_concurrently
from stampwatch.sources.watch_list import WatchList
from stampwatch.streaming.output import Part, StreamOutput

EVENTS = Part("events", CHANGE_LOG.schema)
SEEN_KEYS = Part(
    "remembered", build_schema(row_pk=TEXT, target_table=TEXT, source_ts=TIME)
)


def stream_inserts(
    rows: DataFrame,
    seen: DataFrame,
    specs: WatchList,
    output: StreamOutput,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Append to `EVENTS` one insert for each key of the status tables that was never seen.

    There is no time window. `seen` is a stream too, whose present files all have to come in the
    first batch. Its keys go into Spark's state once, so a batch costs only what has arrived.
    """
    known_keys_df = detection.select_stored_keys(seen, specs).withColumn(
        "unseen", F.lit(False)
    )
    # Deduplication keeps the minimum row in a key's first batch, so a row from `seen` takes priority.
    combined_df = union_by_name(
        [
            known_keys_df,
            detection.drop_null_keys(rows).withColumn("unseen", F.lit(True)),
        ]
    )

    def write_batch(batch_df, folder):
        observed_df = detection.with_observed_at(batch_df.where("unseen"), clock())
        EVENTS.store(folder, detection.to_change_events(observed_df, F.lit(INSERT)))

    return output.start(
        deduplicate_stream(combined_df, ROW_KEY), write_batch, [EVENTS], "update"
    )


def stream_fact_inserts(
    rows: DataFrame,
    seen: DataFrame,
    facts: WatchList,
    output: StreamOutput,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Append one insert to `EVENTS` for each new fact key within the lookback window.

    Lateness is measured against the clock. A Spark watermark tracks the maximum event time, so one
    event dated next week would make all of today's events late. Each batch appends its keys to
    `SEEN_KEYS`. A key is evicted once its latest event leaves the lookback window, after which its
    rows are dropped as late anyway.
    """

    now = None

    def get_latest_in_window(df):
        grouped = detection.filter_insert_window(df, facts, {}, now).groupBy(*ROW_KEY)
        return grouped.agg(F.max("source_ts").alias("source_ts"))

    def write_batch(batch_df, folder):
        nonlocal now
        now = clock()
        on_time_df = detection.with_observed_at(
            detection.filter_insert_window(batch_df, facts, {}, now), now
        )
        recent_keys_df = detection.filter_insert_window(
            output.appended(SEEN_KEYS), facts, {}, now
        )
        known_keys_df = union_by_name(
            [detection.select_stored_keys(seen, facts), recent_keys_df]
        )
        run_concurrently(
            lambda: EVENTS.store(
                folder, _filter_new_keys(on_time_df, known_keys_df, facts)
            ),
            lambda: SEEN_KEYS.store(folder, get_latest_in_window(batch_df)),
        )

    reducers = {
        SEEN_KEYS: lambda keys_df: get_latest_in_window(keys_df).orderBy(*ROW_KEY)
    }
    return output.start(
        detection.drop_null_keys(rows), write_batch, [EVENTS], reducing=reducers
    )


def _filter_new_keys(
    rows: DataFrame, known_keys_df: DataFrame, specs: WatchList
) -> DataFrame:
    """Detect inserts, using the batch's key range per table to skip sorted files of known keys."""
    in_range = F.lit(False)
    by_table = rows.groupBy("target_table")
    for table, *bounds in by_table.agg(F.min("row_pk"), F.max("row_pk")).collect():
        in_range |= (F.col("target_table") == table) & F.col("row_pk").between(*bounds)
    return detection.detect_inserts(
        rows, prefilter_history(known_keys_df.where(in_range), rows, ROW_KEY), specs
    )


def stream_flagged_changes(
    rows: DataFrame, specs: WatchList, output: StreamOutput, clock: Clock = utc_now
) -> StreamingQuery:
    """Append flagged changes to `EVENTS`, deduplicated by key, CDC flag and source timestamp."""
    flagged_df = detection.filter_flagged_rows(
        detection.drop_null_keys(rows), detection.logged_flags(specs)
    )

    def write_batch(batch_df, folder):
        observed_df = detection.with_observed_at(batch_df, clock())
        EVENTS.store(
            folder, detection.to_change_events(observed_df, F.col("cdc_status"))
        )

    key_cols = [*ROW_KEY, "cdc_status", "source_ts"]
    return output.start(
        deduplicate_stream(flagged_df, key_cols), write_batch, [EVENTS], "update"
    )


def stream_lag_breaches(
    changes_df: DataFrame, output: StreamOutput, threshold_sec: int = SLA_BREACH_SEC
) -> StreamingQuery:
    """Append changes that breach the latency threshold to `EVENTS`, deduplicated by event key."""
    breaches_df = deduplicate_stream(
        filter_latency_breaches(changes_df, threshold_sec), EVENT_KEY
    )
    return output.start(
        breaches_df,
        lambda batch_df, folder: EVENTS.store(folder, batch_df),
        [EVENTS],
        "update",
    )


def deduplicate_stream(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update mode.

    Spark's state tracks each key's first and last batch timestamps; a key is new if they are equal.
    """
    value_cols = [name for name in stream_df.columns if name not in key_cols]
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*key_cols)
        .agg(
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
            *([F.min(F.struct(*value_cols)).alias("_row")] if value_cols else []),
        )
        .where("_is_new")
        .select(*key_cols, *[f"_row.{name}" for name in value_cols])
    )
