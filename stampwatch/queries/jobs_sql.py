"""DuckDB SQL equivalents of the queries in `jobs`."""

from stampwatch.model import STATE_TABLES
from stampwatch.queries.common_sql import (
    AS_OF,
    DAY_AGO,
    INITIAL_WATERMARK,
    PENDING_CTES,
    SOURCE_CTES,
    TICK_CTES,
    WEEK_AGO,
    events_sql,
)

SETUP_STATE = "\nUNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,"
    f" count(*) FILTER ({column} IS NULL) AS null_count FROM {table.name}"
    for table in STATE_TABLES
    for column in table.columns
)

_VIEW_ROWS = {
    "current_freshness": "SELECT * FROM newest",
    "cdc_ticks": "SELECT * FROM ticks",
    "cdc_interval_by_table_24h": f"""
        SELECT DISTINCT target_table FROM ticks WHERE observed_at > {DAY_AGO}""",
    "cdc_interval_by_hour_of_day_et": f"""
        SELECT DISTINCT target_table,
               hour(observed_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York')
        FROM ticks WHERE observed_at > {WEEK_AGO}""",
    "change_volume_24h": f"""
        SELECT DISTINCT target_table, change_type FROM change_log WHERE observed_at > {DAY_AGO}""",
    "lag_breaches": f"""
        SELECT * FROM change_log
        WHERE observed_at > {DAY_AGO} AND observation_latency_sec > 1800""",
    "run_health_24h": f"""
        SELECT DISTINCT target_table, task_kind, status
        FROM run_log WHERE started_at > {DAY_AGO}""",
}
PUBLISH_VIEWS = f"WITH {TICK_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count,"
    f" count(DISTINCT target_table) AS table_count FROM ({query})"
    for name, query in _VIEW_ROWS.items()
)

# Excludes the free-text `line` column.
STATUS_REPORT_FIGURES = f"""
WITH {TICK_CTES},
summaries(section, target_table, kind, status, n, line_ts, seconds) AS (
    SELECT 'freshness', target_table, NULL, NULL, row_count, max_source_ts, true_staleness
    FROM newest
    UNION ALL
    SELECT 'coverage', target_table, NULL, NULL, count(*), max(observed_at), NULL
    FROM heartbeat_log GROUP BY target_table
    UNION ALL
    SELECT 'volume', target_table, change_type, NULL, count(*), NULL, max(observation_latency_sec)
    FROM change_log WHERE observed_at > {DAY_AGO} GROUP BY target_table, change_type
    UNION ALL
    SELECT 'health', target_table, task_kind, status, count(*), NULL,
           max(date_diff('second', started_at, finished_at))
    FROM run_log WHERE started_at > {DAY_AGO} GROUP BY target_table, task_kind, status)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY target_table, kind, status) AS line_no,
       * EXCLUDE (section)
FROM summaries
UNION ALL
SELECT 'runs', row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS line_no,
       target_table, task_kind, status, rows_inserted_to_changelog, started_at, NULL
FROM run_log QUALIFY line_no <= 10"""

# Excludes the free-text `error_msg` column.
ACCESS_CHECK_FIGURES = """
SELECT 'RUN_LOG' AS table_name, true AS passed, count(*) + 1 AS row_count FROM run_log
UNION ALL SELECT 'CHANGE_LOG', true, count(*) FROM change_log
UNION ALL SELECT 'HEARTBEAT_LOG', true, count(*) FROM heartbeat_log
UNION ALL SELECT 'APPLICANT_TAGS', true, count(*) FROM applicant_tags
UNION ALL SELECT 'APP_SKILLS', true, count(*) FROM app_skills
UNION ALL SELECT 'REQ_NOTES', true, count(*) FROM req_notes
UNION ALL SELECT 'ACTIVITY_FACT', true, count(*) FROM activity_fact
UNION ALL SELECT 'MISSING_SOURCE', false, NULL"""

SEED_BASELINE = f"""
WITH {SOURCE_CTES}
SELECT DISTINCT target_table, row_pk AS pk_value, {AS_OF} AS first_seen_at, swept AS in_snapshot,
       {INITIAL_WATERMARK} AS mark
FROM keyed WHERE NOT is_fact OR source_ts > {DAY_AGO}"""

RESEED_EXISTING_STATE = f"""
WITH {SOURCE_CTES}
SELECT target_table,
       (SELECT count(DISTINCT row_pk) FROM unseen u WHERE u.target_table = w.target_table
          AND (NOT u.is_fact OR source_ts > {DAY_AGO})) AS keys_added,
       (SELECT count(*) FROM (
            SELECT row_pk FROM keyed k WHERE k.target_table = w.target_table
               AND (NOT k.is_fact OR source_ts > {DAY_AGO})
            UNION SELECT pk_value FROM seen_pks s WHERE s.target_table = w.target_table)
       ) AS seen_keys,
       if(swept, (SELECT count(DISTINCT row_pk) FROM src s WHERE s.target_table = w.target_table),
          NULL) AS snapshot_keys,
       NOT has_mark_row AS mark_created,
       if(has_mark_row, mark, {INITIAL_WATERMARK}) AS mark
FROM watched w"""

POLL_CYCLE = events_sql("polled")

SNAPSHOT_SWEEP = events_sql("vanished")

COLD_START_POLL = f"""
WITH {SOURCE_CTES},
standing AS (SELECT DISTINCT target_table, row_pk, source_ts, cdc_status FROM keyed)
SELECT target_table, 'OK' AS status, 0::BIGINT AS inserts,
       count(*) FILTER (cdc_status = 'U') AS updates,
       count(*) FILTER (cdc_status = 'D' AND logs_deletes) AS deletes,
       row_count, coalesce(max_source_ts, {INITIAL_WATERMARK}) AS mark,
       coalesce(max_source_ts > {INITIAL_WATERMARK} + INTERVAL 600 SECOND, false)
           AS possible_missed_window
FROM readings LEFT JOIN standing USING (target_table)
GROUP BY target_table, row_count, max_source_ts"""

# Excludes the free-text `error_msg` column.
FAILED_SOURCE_FIGURES = f"""
WITH {PENDING_CTES}
SELECT target_table, 'OK' AS status,
       (SELECT count(*) FROM polled p WHERE p.target_table = r.target_table)
           AS rows_inserted_to_changelog,
       coalesce(max_source_ts > r.mark + INTERVAL 600 SECOND, false) AS possible_missed_window,
       coalesce(max_source_ts, r.mark) AS mark
FROM readings r WHERE target_table <> 'APP_SKILLS'
UNION ALL
SELECT target_table, 'ERROR', 0, false, mark FROM watched WHERE target_table = 'APP_SKILLS'"""

POLL_RESTART = f"""
WITH {PENDING_CTES}
SELECT target_table,
       (SELECT count(*) FROM candidates c WHERE c.target_table = r.target_table) AS keys_added,
       (SELECT count(*) FROM inserts i WHERE i.target_table = r.target_table) AS inserts_added,
       (SELECT count(*) FROM flagged f WHERE f.target_table = r.target_table) AS flagged_added,
       coalesce(max_source_ts, mark) AS mark
FROM readings r"""

SWEEP_RESTART = f"""
WITH {PENDING_CTES},
new_keys AS (
    SELECT target_table, row_pk FROM keyed EXCEPT SELECT target_table, pk_value FROM pk_snapshot)
SELECT target_table,
       (SELECT count(*) FROM vanished v WHERE v.target_table = w.target_table) AS deletes_added,
       (SELECT count(DISTINCT row_pk) FROM src s WHERE s.target_table = w.target_table)
           AS snapshot_keys,
       (SELECT count(*) FROM new_keys n WHERE n.target_table = w.target_table) AS keys_new
FROM specs w WHERE swept"""

# One poll per capture after the baseline, with its starting watermark and its change events.
CAPTURE_POLL_CTES = f"""
captures AS (
    SELECT captured_at, count(*) AS row_count, max(lastupdateddate) AS max_source_ts,
           row_number() OVER (ORDER BY captured_at) = 1 AS is_baseline
    FROM req_captures GROUP BY captured_at),
polls AS (
    SELECT *, coalesce(lag(max_source_ts IGNORE NULLS) OVER (ORDER BY captured_at),
                       {INITIAL_WATERMARK}) AS mark
    FROM captures WHERE NOT is_baseline),
baseline AS (SELECT reqid FROM req_captures JOIN captures USING (captured_at) WHERE is_baseline),
polled AS (SELECT * FROM req_captures JOIN polls USING (captured_at) WHERE reqid IS NOT NULL),
poll_events AS (
    SELECT 'I' AS change_type, reqid, lastupdateddate, cdcstatus, captured_at
    FROM polled ANTI JOIN baseline USING (reqid)
    WHERE lastupdateddate > mark - INTERVAL 60 SECOND
    QUALIFY row_number() OVER (
        PARTITION BY reqid ORDER BY captured_at, lastupdateddate, cdcstatus NULLS LAST) = 1
    UNION ALL
    SELECT cdcstatus, reqid, lastupdateddate, cdcstatus, min(captured_at)
    FROM polled WHERE cdcstatus IN ('U', 'D') GROUP BY ALL)"""

REPLAY_CAPTURES = f"""
WITH {CAPTURE_POLL_CTES}
SELECT captured_at AS observed_at, row_count, max_source_ts,
       date_diff('second', max_source_ts, captured_at) AS staleness_sec,
       coalesce(max_source_ts > mark + INTERVAL 600 SECOND, false) AS possible_missed_window,
       count(*) FILTER (change_type = 'I') AS inserts,
       count(*) FILTER (change_type = 'U') AS updates,
       count(*) FILTER (change_type = 'D') AS deletes
FROM polls LEFT JOIN poll_events USING (captured_at) GROUP BY ALL"""

# The second poll uses the watermark written by the first, which may be earlier than the original.
CONCURRENT_POLLS = f"""
WITH {PENDING_CTES},
found AS (
    SELECT DISTINCT u.target_table, row_pk FROM unseen u JOIN readings r USING (target_table)
    WHERE source_ts > u.window_start
       OR NOT u.is_fact AND source_ts > r.max_source_ts - INTERVAL 60 SECOND),
unlogged AS (FROM found EXCEPT SELECT target_table, row_pk FROM change_log WHERE change_type = 'I')
SELECT target_table,
       (SELECT count(*) FROM found f WHERE f.target_table = w.target_table) AS keys_added,
       (SELECT count(*) FROM unlogged u WHERE u.target_table = w.target_table) AS inserts_added,
       (SELECT count(*) FROM flagged f WHERE f.target_table = w.target_table) AS flagged_added,
       (SELECT count(*) FROM vanished v WHERE v.target_table = w.target_table) AS vanished_added,
       if(swept, 3, 2)::BIGINT AS ok_runs
FROM watched w"""
