"""The standard reports as SQL views that stay up to date in a long-running session.

A DataFrame-backed view keeps the file listing from when it was created. A SQL view is resolved
again on every query, so these views reflect later polls, rewritten logs and the query time.
"""

from contextlib import suppress
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stampwatch.functions.times import to_naive_utc
from stampwatch.model import (
    SLA_BREACH_SEC,
    BUSINESS_TIMEZONE,
    CHANGE_LOG,
    HEARTBEAT_LOG,
    LOG_TABLES,
    RUN_LOG,
    RUNNING,
    StateTable,
)
from stampwatch.state.layout import DAY, PARTITION_COLUMNS, MONTH
from stampwatch.state.store import WRITER_LEASE, StateStore

CLOCK_VARIABLE = "stampwatch_clock"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_NOW = f"nvl({CLOCK_VARIABLE}, {_EPOCH} + unix_micros(current_timestamp()) * INTERVAL 1 MICROSECOND)"


def publish_live_views(state: StateStore) -> list[str]:
    """Register the seven report views and return their names. Call this once per session.

    The views have the same columns and rows as those of `register_views`, evaluated at the
    current UTC time or at the time given to `set_clock`.
    """
    spark = state.spark
    report_queries = _build_report_queries()
    set_clock(spark, None)
    log_queries = {f"stored_{log.name}": _stored(state, log) for log in LOG_TABLES}
    for name, query in (log_queries | report_queries).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return list(report_queries)


def set_clock(spark: SparkSession, as_of: datetime | None) -> None:
    """Override the current time for the session's live views. None restores the real time."""
    value = f"TIMESTAMP_NTZ '{to_naive_utc(as_of)}'" if as_of else "NULL"
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {CLOCK_VARIABLE} TIMESTAMP_NTZ DEFAULT {value}"
    )


def _stored(state: StateStore, log: StateTable) -> str:
    """Build SQL that reads the log version current at query time, with day and month columns."""
    versions = state.versions(log)
    columns = ", ".join(log.columns)
    current = versions.current()
    _write_schema_file(state, log)
    current_version_sql = (
        "(SELECT substring_index(max(get_json_object(value, '$.folder')), '=', -1)"
        f" FROM text.`{versions.commits.path}/[0-9]*`)"
    )
    query = f"""
        SELECT {columns}, {DAY}, date({MONTH}) AS {MONTH} FROM parquet.`{versions.folder.path}`
        WHERE version = {current_version_sql}"""
    if inherited_path := versions.notes(current).get("inherits"):
        query += f"""
        UNION ALL SELECT {columns}, date({log.time_column}), trunc(date({log.time_column}), 'month')
        FROM parquet.`{inherited_path}` WHERE '{current.name.partition("=")[2]}' = {current_version_sql}"""
    return query


def _write_schema_file(state: StateStore, log: StateTable) -> None:
    """Write an empty Parquet file outside the log's versions so Spark SQL can infer the schema."""
    schema = to_arrow_schema(log.schema)
    buffer = pa.BufferOutputStream()
    pq.write_table(schema.append(pa.field(DAY, pa.date32())).empty_table(), buffer)
    partition_columns = ["version", WRITER_LEASE, *PARTITION_COLUMNS[log]]
    path = "/".join(
        f"{name}={'1970-01-01' if name == MONTH else 'schema'}"
        for name in partition_columns
    )
    with suppress(FileExistsError):
        (state.versions(log).folder / path).publish(
            "empty.parquet", bytes(buffer.getvalue())
        )


def _seconds(start: str, end: str) -> str:
    """Return the SQL equivalent of `seconds_between`."""
    return " - ".join(
        f"bigint({timestamp} - TIMESTAMP_NTZ '0001-01-01')"
        for timestamp in (end, start)
    )


def _recent_rows_sql(log: StateTable, hours: int = 24) -> str:
    start = f"{_NOW} - INTERVAL {hours} HOURS"
    return f"""(
        SELECT * FROM stored_{log.name} WHERE {log.time_column} > {start}
        AND {DAY} >= date({start}) AND {MONTH} >= trunc(date({start}), 'month'))"""


def _ticks_sql(heartbeats: str) -> str:
    """Build SQL for the ticks: heartbeats whose maximum source timestamp advanced.

    As in `with_previous_row`, only each hour's first and last rows go to a per-table partition.
    """
    return f"""
        WITH hourly AS (
            SELECT *, floor(({_seconds(_EPOCH, "observed_at")}) / 3600) AS hour FROM {heartbeats}),
        inside AS (
            SELECT *, lag((max_source_ts, observed_at)) OVER w AS before,
                   lead(hour) OVER w IS NULL AS is_last
            FROM hourly
            WINDOW w AS (PARTITION BY hour, target_table ORDER BY observed_at, heartbeat_id)),
        paired AS (
            SELECT *, nvl(before, lag((max_source_ts, observed_at)) OVER (
                PARTITION BY if(before IS NULL OR is_last, NULL, hour), target_table
                ORDER BY observed_at, heartbeat_id)) AS previous
            FROM inside WHERE before IS NULL OR is_last OR max_source_ts > before.max_source_ts)
        SELECT heartbeat_id, target_table, observed_at AS tick_observed_at,
               max_source_ts AS tick_max_source_ts, previous.max_source_ts AS prev_max_source_ts,
               previous.observed_at AS prev_observed_at,
               {_seconds("previous.observed_at", "observed_at")} AS interval_sec
        FROM paired WHERE max_source_ts > previous.max_source_ts"""


def _recent_ticks_sql(hours: int) -> str:
    """Build SQL for the ticks in the last `hours` hours.

    Of the older heartbeats, only each table's latest is shuffled, and it cannot be a tick itself.
    """
    heartbeat_columns = "observed_at, heartbeat_id, max_source_ts"
    heartbeats_sql = f"""(
        SELECT target_table, {heartbeat_columns} FROM {_recent_rows_sql(HEARTBEAT_LOG, hours)}
        UNION ALL SELECT target_table, last.* FROM (
            SELECT target_table, max(({heartbeat_columns})) AS last FROM stored_heartbeat_log
            WHERE observed_at <= {_NOW} - INTERVAL {hours} HOURS GROUP BY target_table))"""
    return f"({_ticks_sql(heartbeats_sql)})"


def _build_report_queries() -> dict[str, str]:
    heartbeat_columns = "source_ts_column, max_source_ts, observed_at"
    count_columns = "row_count, cdc_i_count, cdc_u_count, cdc_d_count"
    tick_timestamp = f"timestamp_seconds({_seconds(_EPOCH, 'tick_observed_at')})"
    local_seconds = (
        f"unix_seconds(from_utc_timestamp({tick_timestamp}, '{BUSINESS_TIMEZONE}'))"
    )
    interval_percentiles = """percentile(interval_sec, 0.5) AS p50_interval_sec,
                   percentile(interval_sec, 0.95) AS p95_interval_sec"""
    latency_percentiles = "percentile_approx(observation_latency_sec, array(0.5, 0.95))"
    runtime = _seconds("started_at", "finished_at")
    return {
        "current_freshness": f"""
            SELECT target_table, {heartbeat_columns},
                   {_seconds("max_source_ts", "observed_at")} AS staleness_sec, {count_columns}
            FROM (SELECT target_table, newest.* FROM (
                SELECT target_table,
                       max_by(({heartbeat_columns}, {count_columns}), (observed_at, heartbeat_id)) AS newest
                FROM stored_heartbeat_log GROUP BY target_table))""",
        "cdc_ticks": _ticks_sql("stored_heartbeat_log"),
        "cdc_interval_by_table_24h": f"""
            SELECT target_table, count(*) AS tick_count, avg(interval_sec) AS avg_interval_sec,
                   {interval_percentiles},
                   max(interval_sec) AS max_interval_sec, min(interval_sec) AS min_interval_sec
            FROM {_recent_ticks_sql(24)} GROUP BY ALL""",
        "cdc_interval_by_hour_of_day_et": f"""
            SELECT target_table, int(pmod(floor({local_seconds} / 3600), 24)) AS hour_of_day_et,
                   count(*) AS tick_count, {interval_percentiles}
            FROM {_recent_ticks_sql(168)} GROUP BY ALL""",
        "change_volume_24h": f"""
            SELECT target_table, change_type, count(*) AS event_count,
                   avg(observation_latency_sec) AS avg_latency_sec,
                   double({latency_percentiles}[0]) AS p50_latency_sec,
                   double({latency_percentiles}[1]) AS p95_latency_sec,
                   max(observation_latency_sec) AS max_latency_sec
            FROM {_recent_rows_sql(CHANGE_LOG)} GROUP BY ALL""",
        "lag_breaches": f"""
            SELECT {", ".join(CHANGE_LOG.columns[1:])} FROM {_recent_rows_sql(CHANGE_LOG)}
            WHERE observation_latency_sec > {SLA_BREACH_SEC} ORDER BY observation_latency_sec DESC""",
        # A run is logged when it starts and again when it finishes; prefer the finished row.
        "run_health_24h": f"""
            SELECT target_table, task_kind, status, count(*) AS run_count,
                   sum(rows_inserted_to_changelog) AS total_changes_logged,
                   count_if(possible_missed_window) AS possibly_missed_windows,
                   avg({runtime}) AS avg_runtime_sec, max({runtime}) AS max_runtime_sec
            FROM (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY status <=> '{RUNNING}') AS n
                  FROM {_recent_rows_sql(RUN_LOG)})
            WHERE n = 1 GROUP BY ALL""",
    }
