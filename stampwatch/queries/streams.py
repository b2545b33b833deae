"""Queries that run each streaming job until it has processed all of the exported data."""

from pyspark.sql import DataFrame, SparkSession

from stampwatch.frames import union_by_name
from stampwatch.model import (
    CHANGE_LOG,
    COUNT,
    HEARTBEAT_LOG,
    RUN_LOG,
    SEEN_PKS,
    TEXT,
    TIME,
    StateTable,
    build_schema,
)
from stampwatch.queries.dataset import (
    AS_OF,
    CAPTURE_SCHEMA,
    FACT_TABLES,
    REQ,
    STATUS_TABLES,
    ExportedDataset,
)
from stampwatch.sources.scan import scan_source
from stampwatch.sources.watch_list import WatchList
from stampwatch.state.folders import new_work_folder
from stampwatch.streaming import changes, monitors, service, volume
from stampwatch.streaming.output import StreamOutput, read_parquet_stream

# Order-independent jobs process a backlog in micro-batches of this size. The exported files are
# not sorted by time, so jobs that require time order read them all in a single batch.
BOUNDED_BATCH_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30}

_EVENT_DEDUP_KEY = ["target_table", "row_pk", "change_type", "source_lastupdateddate"]


def stream_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll and sweep REQ captures as they arrive, restarting the stream halfway through."""
    dataset = ExportedDataset(spark, data_dir)
    state = dataset.empty_state()
    inbox = new_work_folder(spark, "inbox")
    # The export is complete, so even its latest capture is no longer being written.
    captures = service.list_finished_captures(
        spark, dataset.folder("req_captures").path, closed=True
    )
    midpoint = len(captures) // 2
    for capture_batch in filter(None, [captures[:midpoint], captures[midpoint:]]):
        service.announce(inbox, *capture_batch)
        service.stream_poll(inbox, REQ, CAPTURE_SCHEMA, state).awaitTermination()
    return state.read(CHANGE_LOG).drop("change_id")


def stream_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each never-seen key of the status tables, once."""
    dataset = ExportedDataset(spark, data_dir)
    output = _create_stream_output(spark)
    source_df = _read_source_stream(dataset, STATUS_TABLES)
    seen_keys = read_parquet_stream(
        spark, dataset.folder(SEEN_PKS.name).path, SEEN_PKS.schema
    )
    changes.stream_inserts(
        source_df, seen_keys, STATUS_TABLES, output, lambda: AS_OF
    ).awaitTermination()
    return output.appended(changes.EVENTS).select(
        *_EVENT_DEDUP_KEY, "cdcstatus_observed"
    )


def stream_fact_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one insert event for each new activity that arrives less than 24 hours late."""
    dataset = ExportedDataset(spark, data_dir)
    output = _create_stream_output(spark)
    source_df = _read_source_stream(dataset, FACT_TABLES)
    seen_keys = dataset.read(SEEN_PKS)
    changes.stream_fact_inserts(
        source_df, seen_keys, FACT_TABLES, output, lambda: AS_OF
    ).awaitTermination()
    return output.appended(changes.EVENTS).select(
        *_EVENT_DEDUP_KEY[1:], "observation_latency_sec"
    )


def stream_flagged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the REQ table's flagged updates and deletes, deduplicated across all captures."""
    location = ExportedDataset(spark, data_dir).folder("req_captures").path
    output = _create_stream_output(spark)
    source_df = scan_source(
        read_parquet_stream(spark, location, CAPTURE_SCHEMA, **BOUNDED_BATCH_OPTIONS),
        REQ,
    )
    changes.stream_flagged_changes(
        source_df, [REQ], output, lambda: AS_OF
    ).awaitTermination()
    return output.appended(changes.EVENTS).select(*_EVENT_DEDUP_KEY)


def stream_lag_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each change with an observation latency over 30 minutes."""
    events = _read_log_stream(spark, data_dir, CHANGE_LOG)
    output = _create_stream_output(spark)
    changes.stream_lag_breaches(events, output).awaitTermination()
    alerts = output.appended(changes.EVENTS)
    return alerts.select(*_EVENT_DEDUP_KEY, "observed_at", "observation_latency_sec")


def stream_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate change volume and latency over 24-hour windows that slide by one hour."""
    events = _read_log_stream(spark, data_dir, CHANGE_LOG)
    output = _create_stream_output(spark)
    volume.stream_change_volume(events, output).awaitTermination()
    return volume.read_volume_windows(output)


def stream_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness table after processing all heartbeats."""
    heartbeats = _read_log_stream(spark, data_dir, HEARTBEAT_LOG)
    output = _create_stream_output(spark)
    monitors.stream_freshness(heartbeats, output).awaitTermination()
    return output.latest(monitors.FRESHNESS)


def stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source refresh with its poll interval, cycle length and missed-window flag."""
    heartbeats = _read_log_stream(spark, data_dir, HEARTBEAT_LOG, in_order=True)
    output = _create_stream_output(spark)
    monitors.stream_ticks(heartbeats, output).awaitTermination()
    return output.appended(monitors.TICKS)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised on a task's third consecutive error and cleared on its next success."""
    runs = _read_log_stream(spark, data_dir, RUN_LOG, in_order=True)
    output = _create_stream_output(spark)
    monitors.stream_error_alerts(runs, output).awaitTermination()
    return output.appended(monitors.ALERTS)


def _create_stream_output(spark: SparkSession) -> StreamOutput:
    return StreamOutput(new_work_folder(spark, "stream"))


def _read_log_stream(
    spark: SparkSession, data_dir: str, log: StateTable, in_order: bool = False
) -> DataFrame:
    location = ExportedDataset(spark, data_dir).folder(log.name).path
    return read_parquet_stream(
        spark, location, log.schema, **({} if in_order else BOUNDED_BATCH_OPTIONS)
    )


def _read_source_stream(dataset: ExportedDataset, specs: WatchList) -> DataFrame:
    def read_source(spec):
        status_field = {} if spec.is_fact else {spec.status_col: TEXT}
        schema = build_schema(**{spec.key: COUNT, spec.ts_col: TIME}, **status_field)
        source_df = read_parquet_stream(
            dataset.spark, spec.location, schema, **BOUNDED_BATCH_OPTIONS
        )
        return scan_source(source_df, spec)

    return union_by_name(map(read_source, dataset.located(specs)))
