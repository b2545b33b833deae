"""DuckDB SQL equivalents of the queries in `streams`."""

from stampwatch.queries.changes_sql import VOLUME_AGGREGATES
from stampwatch.queries.common_sql import AS_OF, DAY_AGO, SOURCE_CTES, TICK_CTES
from stampwatch.queries.freshness_sql import CURRENT_FRESHNESS
from stampwatch.queries.jobs_sql import CAPTURE_POLL_CTES

STREAM_POLL = f"""
WITH {CAPTURE_POLL_CTES},
sweeps AS (
    SELECT captured_at, lead(captured_at) OVER (ORDER BY captured_at) AS next_sweep
    FROM captures WHERE is_baseline OR minute(captured_at) % 5 = 0),
vanished AS (
    SELECT reqid, min(next_sweep) AS captured_at
    FROM (SELECT reqid, next_sweep FROM req_captures JOIN sweeps USING (captured_at)
          WHERE reqid IS NOT NULL AND next_sweep IS NOT NULL
          EXCEPT SELECT reqid, captured_at FROM req_captures)
    GROUP BY reqid),
logged AS (
    SELECT * FROM poll_events e
    WHERE change_type <> 'D' OR lastupdateddate IS NOT NULL OR NOT EXISTS (
        SELECT 1 FROM vanished v WHERE v.reqid = e.reqid AND v.captured_at < e.captured_at)
    UNION ALL SELECT 'D', reqid, NULL, 'silent-disappear', captured_at FROM vanished)
SELECT 'REQ' AS target_table, change_type, reqid::VARCHAR AS row_pk,
       lastupdateddate AS source_lastupdateddate, cdcstatus AS cdcstatus_observed,
       captured_at AS observed_at,
       date_diff('second', lastupdateddate, captured_at) AS observation_latency_sec
FROM logged"""

STREAM_FLAGGED_CHANGES = """
SELECT DISTINCT 'REQ' AS target_table, reqid::VARCHAR AS row_pk, cdcstatus AS change_type,
       lastupdateddate AS source_lastupdateddate
FROM req_captures WHERE reqid IS NOT NULL AND cdcstatus IN ('U', 'D')"""

STREAM_FRESHNESS = CURRENT_FRESHNESS

STREAM_TICKS = f"""
WITH {TICK_CTES}
SELECT heartbeat_id, target_table, observed_at AS tick_observed_at,
       max_source_ts AS tick_max_source_ts, interval_sec, cycle_sec,
       jump_us > 600e6 AS possible_missed_window
FROM ticks"""

STREAM_ERROR_ALERTS = """
WITH stretches AS (
    SELECT *, count(*) FILTER (status = 'OK') OVER (
        PARTITION BY target_table, task_kind ORDER BY started_at, run_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
    FROM run_log WHERE status IN ('OK', 'ERROR'))
SELECT run_id, target_table, task_kind, started_at, if(status = 'OK', 'cleared', 'raised') AS alert,
       count(*) FILTER (status = 'ERROR') OVER (
           PARTITION BY target_table, task_kind, stretch ORDER BY started_at, run_id) AS error_count
FROM stretches QUALIFY if(status = 'OK', error_count >= 3, error_count = 3)"""

WINDOW_LATENCIES = f"""
WITH placed AS (
    SELECT *, date_trunc('hour', observed_at) - to_hours(unnest(range(24))) AS window_start
    FROM change_log)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, target_table, change_type,
       {VOLUME_AGGREGATES}
FROM placed GROUP BY ALL"""

# The queries below return all candidate rows; each stream emits only the first to arrive per key.
UNSEEN_STATUS_ROWS = f"""
WITH {SOURCE_CTES}
SELECT target_table, row_pk, 'I' AS change_type, source_ts AS source_lastupdateddate,
       cdc_status AS cdcstatus_observed
FROM unseen WHERE NOT is_fact"""

UNSEEN_FACT_ROWS = f"""
WITH {SOURCE_CTES}
SELECT row_pk, 'I' AS change_type, source_ts AS source_lastupdateddate,
       date_diff('second', source_ts, {AS_OF}) AS observation_latency_sec
FROM unseen WHERE is_fact AND source_ts > {DAY_AGO}"""

BREACHING_ROWS = """
SELECT target_table, row_pk, change_type, source_lastupdateddate, observed_at,
       observation_latency_sec
FROM change_log WHERE observation_latency_sec > 1800"""
