"""DuckDB SQL equivalents of the queries in `health`."""

from stampwatch.queries.common_sql import AS_OF, DAY_AGO

_TASK_WINDOW_SPEC = "PARTITION BY target_table, task_kind ORDER BY started_at, run_id"

RUN_HEALTH = f"""
SELECT target_table, task_kind, status, count(*) AS run_count,
       sum(rows_inserted_to_changelog)::BIGINT AS total_changes_logged,
       count(*) FILTER (possible_missed_window) AS possibly_missed_windows,
       avg(date_diff('second', started_at, finished_at)) AS avg_runtime_sec,
       max(date_diff('second', started_at, finished_at)) AS max_runtime_sec
FROM run_log WHERE started_at > {DAY_AGO} GROUP BY ALL"""

RECENT_RUNS = """
SELECT row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS line_no, * EXCLUDE (run_id),
       strftime(started_at, '%H:%M:%S')
       || ' ' || target_table || repeat(' ', 16 - length(target_table))
       || ' ' || task_kind || repeat(' ', 22 - length(task_kind))
       || ' ' || status || ' rows=' || coalesce(rows_inserted_to_changelog::VARCHAR, 'null')
       || if(possible_missed_window, ' MW', '')
       || if(error_msg <> '', ' ERR:' || left(error_msg, 80), '') AS summary
FROM run_log QUALIFY line_no <= 10"""

LATEST_OPEN_RUNS = f"""
WITH runs AS (
    SELECT *, max(started_at) OVER (PARTITION BY target_table, task_kind) AS last_start
    FROM run_log)
SELECT target_table, task_kind, run_id, started_at,
       count(*) OVER (PARTITION BY target_table, task_kind) AS open_runs,
       date_diff('second', started_at, {AS_OF}) AS open_sec, last_start > started_at AS abandoned
FROM runs WHERE status = 'RUNNING' QUALIFY lead(run_id) OVER ({_TASK_WINDOW_SPEC}) IS NULL"""

EXPLAIN_MISSED_WINDOWS = f"""
WITH runs AS (
    SELECT *, lag(if(status = 'OK', started_at, NULL) IGNORE NULLS) OVER ({_TASK_WINDOW_SPEC})
                  AS prev_ok_started_at
    FROM run_log)
SELECT run_id, target_table, started_at, prev_ok_started_at,
       date_diff('second', prev_ok_started_at, started_at) AS gap_sec,
       CASE WHEN gap_sec IS NULL THEN 'cold_start' WHEN gap_sec > 90 THEN 'polling_gap'
            ELSE 'slow_source' END AS cause
FROM runs WHERE possible_missed_window"""

ERROR_STREAKS = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (status <> 'ERROR') OVER w AS streak,
           lead(run_id) OVER w IS NULL AS is_last
    FROM run_log WINDOW w AS ({_TASK_WINDOW_SPEC}))
SELECT target_table, task_kind, first(run_id ORDER BY started_at, run_id) AS first_run_id,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at,
       count(*) AS error_count, last(error_msg ORDER BY started_at, run_id) AS last_error_msg,
       bool_or(is_last) AS ongoing
FROM runs WHERE status = 'ERROR' GROUP BY target_table, task_kind, streak"""

OVERLAPPING_RUNS = """
SELECT r.run_id, r.target_table, r.task_kind, r.started_at, count(*) AS earlier_running,
       max(e.finished_at) AS busy_until
FROM run_log r JOIN run_log e
  ON e.target_table = r.target_table AND e.task_kind = r.task_kind
 AND e.started_at <= r.started_at AND e.finished_at > r.started_at
WHERE e.started_at < r.started_at OR e.run_id < r.run_id GROUP BY ALL"""

POLLING_GAPS = f"""
WITH points AS (
    SELECT target_table, observed_at FROM heartbeat_log WHERE observed_at < {AS_OF}
    UNION SELECT target_table, {AS_OF} FROM heartbeat_log),
spans AS (
    SELECT target_table, observed_at AS gap_end,
           lag(observed_at) OVER (PARTITION BY target_table ORDER BY observed_at) AS gap_start
    FROM points),
gaps AS (
    SELECT target_table, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_sec,
           (SELECT count(*) FROM run_log r
            WHERE r.target_table = s.target_table AND task_kind = 'heartbeat_and_changes'
              AND status <> 'OK' AND started_at > gap_start AND started_at < gap_end) AS failed_runs
    FROM spans s WHERE gap_sec > 90)
SELECT *, if(failed_runs > 0, 'runs_failed', 'not_started') AS cause, gap_end = {AS_OF} AS ongoing
FROM gaps"""

RUN_COUNT_RECONCILIATION = """
SELECT run_id, r.target_table, task_kind, started_at,
       coalesce(rows_inserted_to_changelog, 0) AS reported_events, count(change_id) AS logged_events
FROM run_log r LEFT JOIN change_log c
  ON c.target_table = r.target_table AND observed_at BETWEEN started_at AND finished_at
 AND task_kind = if(cdcstatus_observed = 'silent-disappear',
                    'snapshot_diff', 'heartbeat_and_changes')
WHERE finished_at IS NOT NULL AND task_kind IN ('heartbeat_and_changes', 'snapshot_diff')
GROUP BY run_id, r.target_table, task_kind, started_at, rows_inserted_to_changelog
HAVING reported_events <> logged_events"""

ROW_COUNT_RECONCILIATION = """
WITH closings AS (
    SELECT *, observed_at::DATE AS close_day FROM heartbeat_log
    QUALIFY row_number() OVER (
        PARTITION BY target_table, close_day ORDER BY observed_at DESC, heartbeat_id DESC) = 1),
periods AS (
    SELECT target_table, close_day, row_count, row_count - lag(row_count) OVER w AS row_delta,
           lag(observed_at) OVER w AS opened_at, observed_at AS closed_at
    FROM closings WINDOW w AS (PARTITION BY target_table ORDER BY close_day))
SELECT p.target_table, close_day, row_count, row_delta,
       count(DISTINCT row_pk) FILTER (change_type = 'I') AS inserted_keys,
       count(DISTINCT row_pk) FILTER (cdcstatus_observed = 'silent-disappear') AS vanished_keys,
       row_delta - inserted_keys + vanished_keys AS unexplained
FROM periods p LEFT JOIN change_log c
  ON c.target_table = p.target_table AND observed_at > opened_at AND observed_at <= closed_at
WHERE opened_at IS NOT NULL GROUP BY p.target_table, close_day, row_count, row_delta"""

STATE_AUDIT = """
WITH identities AS (
    SELECT target_table, row_pk, change_type, source_lastupdateddate FROM change_log),
seen AS (SELECT target_table, pk_value FROM seen_pks),
snapshots AS (SELECT target_table, pk_value FROM pk_snapshot),
breaches(check_name, target_table) AS (
    SELECT 'repeated_event', target_table
    FROM (FROM identities EXCEPT ALL SELECT DISTINCT * FROM identities)
    UNION ALL SELECT 'repeated_seen_key', target_table
    FROM (FROM seen EXCEPT ALL SELECT DISTINCT * FROM seen)
    UNION ALL SELECT 'repeated_snapshot_key', target_table
    FROM (FROM snapshots EXCEPT ALL SELECT DISTINCT * FROM snapshots)
    UNION ALL SELECT 'insert_not_seen', target_table
    FROM (SELECT target_table, row_pk FROM change_log WHERE change_type = 'I' EXCEPT FROM seen)
    WHERE target_table IN (SELECT target_table FROM seen)
    UNION ALL SELECT 'snapshot_not_seen', target_table FROM (FROM snapshots EXCEPT FROM seen)
    UNION ALL SELECT 'flag_counts_off', target_table
    FROM heartbeat_log WHERE cdc_i_count + cdc_u_count + cdc_d_count <> row_count
    UNION ALL SELECT 'mark_missing', target_table
    FROM (SELECT target_table, source_ts_column FROM heartbeat_log EXCEPT
          SELECT target_table, watermark_column FROM watermark_state WHERE last_seen_at IS NOT NULL)
    UNION ALL SELECT 'run_abandoned', target_table FROM run_log
    QUALIFY status = 'RUNNING'
        AND started_at < max(started_at) OVER (PARTITION BY target_table, task_kind))
SELECT check_name, target_table, count(*) AS violations FROM breaches GROUP BY ALL"""
