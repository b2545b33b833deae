"""DuckDB SQL equivalents of the queries in `detection`."""

from stampwatch.queries.common_sql import (
    AS_OF,
    DAY_AGO,
    INITIAL_WATERMARK,
    PENDING_CTES,
    SOURCE_CTES,
    events_sql,
)

SCAN_WATCH_SET = f"WITH {SOURCE_CTES} SELECT * FROM src"

SOURCE_HEARTBEATS = f"""
WITH {SOURCE_CTES}
SELECT target_table, stamp_column AS source_ts_column, max_source_ts, {AS_OF} AS observed_at,
       date_diff('second', max_source_ts, {AS_OF}) AS staleness_sec, row_count,
       if(is_fact, NULL, count(*) FILTER (cdc_status = 'I')) AS cdc_i_count,
       if(is_fact, NULL, count(*) FILTER (cdc_status = 'U')) AS cdc_u_count,
       if(is_fact, NULL, count(*) FILTER (cdc_status = 'D')) AS cdc_d_count,
       mark AS prior_mark,
       coalesce(max_source_ts > mark + INTERVAL 600 SECOND, false) AS possible_missed_window
FROM readings LEFT JOIN src USING (target_table)
GROUP BY target_table, stamp_column, is_fact, max_source_ts, row_count, mark"""

_WATCHED_ROWS = (
    f"WITH {SOURCE_CTES} SELECT src.* FROM src JOIN watched USING (target_table)"
)
SINCE_WATERMARK = f"{_WATCHED_ROWS} WHERE NOT is_fact AND source_ts > window_start"
EVENT_TIME_LOOKBACK = f"{_WATCHED_ROWS} WHERE is_fact AND source_ts > {DAY_AGO}"
FLAGGED_ROWS = (
    f"{_WATCHED_ROWS} WHERE cdc_status = 'U' OR cdc_status = 'D' AND logs_deletes"
)

DETECT_INSERTS = events_sql("inserts WHERE target_table <> 'ACTIVITY_FACT'")
DETECT_FACT_INSERTS = events_sql("inserts WHERE target_table = 'ACTIVITY_FACT'")
DETECT_UPDATES = events_sql("unlogged_flags WHERE change_type = 'U'")
DETECT_SILENT_DELETES = events_sql("vanished")
_FLAGGED_DELETES = events_sql("unlogged_flags WHERE change_type = 'D'")
DETECT_FLAGGED_DELETES = f"SELECT * EXCLUDE (change_id) FROM ({_FLAGGED_DELETES})"

_SEEN_KEYS = f"""
WITH {PENDING_CTES} SELECT DISTINCT target_table, row_pk AS pk_value, {AS_OF} AS first_seen_at"""
ACCUMULATE_SEEN_KEYS = f"{_SEEN_KEYS} FROM candidates"
SEED_SEEN_KEYS = f"{_SEEN_KEYS} FROM unseen WHERE NOT is_fact"
SEED_RECENT_KEYS = f"{_SEEN_KEYS} FROM unseen WHERE is_fact AND source_ts > {DAY_AGO}"

PENDING_CHANGE_SUMMARY = f"""
WITH {PENDING_CTES},
pending AS (
    SELECT target_table, change_type, date_diff('second', source_ts, {AS_OF}) AS latency,
           false AS silent
    FROM polled
    UNION ALL SELECT target_table, change_type, NULL, true FROM vanished)
SELECT target_table, change_type, count(*) AS event_count, count(*) FILTER (silent) AS silent_count,
       avg(latency) AS avg_latency_sec, quantile_cont(latency, 0.5) AS p50_latency_sec,
       quantile_cont(latency, 0.95) AS p95_latency_sec, max(latency) AS max_latency_sec
FROM pending GROUP BY ALL"""

LATE_ARRIVALS = f"""
WITH {SOURCE_CTES},
unseen_keys AS (
    SELECT target_table, row_pk, is_fact, window_start, max(source_ts) AS source_ts
    FROM unseen GROUP BY ALL)
SELECT target_table, row_pk, source_ts, window_start,
       date_diff('second', source_ts, window_start) AS behind_sec
FROM unseen_keys k
WHERE (source_ts IS NULL OR source_ts <= window_start)
  AND (NOT is_fact OR source_ts > (SELECT min(first_seen_at) - INTERVAL 24 HOUR FROM seen_pks s
                                   WHERE s.target_table = k.target_table))"""

WINDOW_SIZING = f"""
WITH {SOURCE_CTES},
windows AS (
    SELECT target_table, window_sec,
           coalesce(if(is_fact, {AS_OF}, mark) - to_seconds(window_sec), {INITIAL_WATERMARK}) AS opens
    FROM (SELECT *, unnest([0, 60, 3600, 86400, 604800])::BIGINT AS window_sec FROM watched)),
counted AS (
    SELECT target_table, window_sec,
           (SELECT count(*) FROM src s
            WHERE s.target_table = w.target_table AND source_ts > opens) AS rows_in_window,
           (SELECT count(DISTINCT row_pk) FROM unseen u
            WHERE u.target_table = w.target_table AND source_ts > opens) AS keys_caught,
           (SELECT count(DISTINCT row_pk) FROM unseen u
            WHERE u.target_table = w.target_table) AS unseen_keys
    FROM windows w)
SELECT * EXCLUDE (unseen_keys), unseen_keys - keys_caught AS keys_missed FROM counted"""

DUPLICATE_KEY_LOSSES = """
WITH activities AS (
    SELECT actdatetime,
           row_number() OVER (PARTITION BY activitykey ORDER BY actdatetime) > 1 AS hidden
    FROM (SELECT DISTINCT * FROM activity_fact)
    WHERE activitykey IS NOT NULL AND actdatetime IS NOT NULL)
SELECT actdatetime::DATE AS event_day, count(*) AS event_count,
       count(*) FILTER (hidden) AS hidden_count, hidden_count / event_count AS miss_rate
FROM activities GROUP BY event_day"""

DELETE_COVERAGE = f"""
WITH {SOURCE_CTES},
known AS (SELECT target_table, row_pk FROM keyed UNION SELECT target_table, pk_value FROM seen_pks),
fates AS (
    SELECT target_table, id NOT IN (SELECT (target_table, row_pk) FROM keyed) AS vanished,
           id IN (SELECT (target_table, row_pk) FROM keyed EXCEPT
                  SELECT (target_table, row_pk) FROM keyed WHERE cdc_status IS DISTINCT FROM 'D')
               AS flagged,
           id NOT IN (SELECT (target_table, row_pk) FROM change_log WHERE change_type = 'D')
               AS unlogged
    FROM (SELECT target_table, (target_table, row_pk) AS id FROM known)
    JOIN specs USING (target_table) WHERE NOT is_fact)
SELECT target_table, count(*) AS known_keys, count(*) FILTER (flagged) AS flagged_keys,
       count(*) FILTER (flagged AND unlogged) AS unlogged_flagged_keys,
       count(*) FILTER (vanished) AS vanished_keys,
       count(*) FILTER (vanished AND unlogged) AS unlogged_vanished_keys,
       (unlogged_flagged_keys + unlogged_vanished_keys) / known_keys AS unlogged_share
FROM fates GROUP BY target_table"""

ZOMBIE_ROWS = f"""
WITH {SOURCE_CTES},
alive AS (
    SELECT target_table, row_pk, count(*) AS live_rows, max(source_ts) AS source_ts
    FROM keyed WHERE swept AND cdc_status IS DISTINCT FROM 'D' GROUP BY ALL),
deleted AS (
    SELECT target_table, row_pk, max(observed_at) AS deleted_at,
           CASE count(*) FILTER (cdcstatus_observed = 'silent-disappear')
               WHEN count(*) THEN 'silent' WHEN 0 THEN 'flagged' ELSE 'both' END AS delete_kind
    FROM change_log WHERE change_type = 'D' GROUP BY target_table, row_pk)
SELECT * FROM alive JOIN deleted USING (target_table, row_pk)"""

_KEY_STATE_CTES = """
numbered AS (
    SELECT captured_at, row_number() OVER (ORDER BY captured_at) AS place
    FROM (SELECT DISTINCT captured_at FROM req_captures)),
states AS (
    SELECT reqid, captured_at, place, max(lastupdateddate) AS stamp,
           list_sort(list(DISTINCT json_array(companyid, title, payrate, openings)::VARCHAR))
               AS content,
           min(place) OVER (PARTITION BY reqid) AS first_place
    FROM req_captures JOIN numbered USING (captured_at)
    WHERE reqid IS NOT NULL GROUP BY reqid, captured_at, place)"""

# Returns the raw content instead of its hash.
SILENT_EDITS = f"""
WITH {_KEY_STATE_CTES}
SELECT b.reqid, b.captured_at, a.captured_at AS prev_captured_at, b.stamp AS lastupdateddate,
       a.content::VARCHAR AS old_content, b.content::VARCHAR AS new_content
FROM states a JOIN states b ON a.reqid = b.reqid AND a.place + 1 = b.place
WHERE a.stamp IS NOT DISTINCT FROM b.stamp AND a.content <> b.content"""

CAPTURE_TRANSITIONS = f"""
WITH {_KEY_STATE_CTES},
moves AS (
    SELECT coalesce(b.place, a.place + 1) AS place,
           CASE WHEN b.reqid IS NULL THEN 'vanished'
                WHEN a.reqid IS NULL THEN if(b.first_place < b.place, 'returned', 'appeared')
                WHEN a.stamp IS DISTINCT FROM b.stamp
                    THEN if(a.content = b.content, 'restamped', 'updated')
                ELSE if(a.content = b.content, 'unchanged', 'silent_edit') END AS transition
    FROM states a FULL JOIN states b ON a.reqid = b.reqid AND a.place + 1 = b.place)
SELECT captured_at, transition, count(*) AS key_count
FROM moves JOIN numbered USING (place) WHERE place > 1 GROUP BY ALL"""
