"""DuckDB SQL fragments shared by the reference queries."""

AS_OF = "TIMESTAMP '2024-03-13 15:00:00'"
DAY_AGO = f"({AS_OF} - INTERVAL 24 HOUR)"
WEEK_AGO = f"({AS_OF} - INTERVAL 168 HOUR)"
INITIAL_WATERMARK = "TIMESTAMP '2000-01-01'"

# The watch list with its watermarks, the union of all source rows, and per-source metrics.
SOURCE_CTES = f"""
specs(target_table, stamp_column, is_fact, logs_deletes, swept) AS (VALUES
    ('APPLICANT_TAGS', 'LASTUPDATEDDATE', false, false, true),
    ('APP_SKILLS', 'LASTUPDATEDDATE', false, true, true),
    ('REQ_NOTES', 'LASTUPDATEDDATE', false, false, false),
    ('ACTIVITY_FACT', 'ACTDATETIME', true, false, false)),
watched AS (
    SELECT s.*, w.last_seen_at AS mark, w.target_table IS NOT NULL AS has_mark_row,
           CASE WHEN is_fact THEN {DAY_AGO}
                ELSE coalesce(w.last_seen_at - INTERVAL 60 SECOND, {INITIAL_WATERMARK})
           END AS window_start
    FROM specs s LEFT JOIN watermark_state w
      ON w.target_table = s.target_table AND w.watermark_column = s.stamp_column),
src(target_table, row_pk, source_ts, cdc_status) AS (
    SELECT 'APPLICANT_TAGS', tagid::VARCHAR, lastupdateddate, cdcstatus FROM applicant_tags
    UNION ALL SELECT 'APP_SKILLS', skillid::VARCHAR, lastupdateddate, cdcstatus FROM app_skills
    UNION ALL SELECT 'REQ_NOTES', noteid::VARCHAR, lastupdateddate, cdcstatus FROM req_notes
    UNION ALL SELECT 'ACTIVITY_FACT', activitykey::VARCHAR, actdatetime, NULL FROM activity_fact),
keyed AS (SELECT * FROM src JOIN watched USING (target_table) WHERE row_pk IS NOT NULL),
unseen AS (
    SELECT * FROM keyed k ANTI JOIN seen_pks s
      ON s.target_table = k.target_table AND s.pk_value = k.row_pk),
readings AS (
    SELECT w.*, max(source_ts) AS max_source_ts, count(s.target_table) AS row_count
    FROM watched w LEFT JOIN src s ON s.target_table = w.target_table GROUP BY ALL)"""

# The events that the next poll and sweep would log.
PENDING_CTES = f"""{SOURCE_CTES},
candidates AS (
    SELECT target_table, row_pk, source_ts, if(is_fact, 'I', cdc_status) AS cdc_status
    FROM unseen WHERE source_ts > window_start
    QUALIFY row_number() OVER (
        PARTITION BY target_table, row_pk ORDER BY source_ts, unseen.cdc_status NULLS LAST) = 1),
inserts AS (
    SELECT *, 'I' AS change_type FROM candidates n WHERE NOT EXISTS (
        SELECT 1 FROM change_log c
        WHERE c.target_table = n.target_table AND c.row_pk = n.row_pk AND c.change_type = 'I')),
unlogged_flags AS (
    SELECT DISTINCT target_table, row_pk, source_ts, cdc_status, cdc_status AS change_type
    FROM keyed k WHERE cdc_status IN ('U', 'D') AND NOT EXISTS (
        SELECT 1 FROM change_log c
        WHERE c.target_table = k.target_table AND c.row_pk = k.row_pk
          AND c.change_type = k.cdc_status
          AND c.source_lastupdateddate IS NOT DISTINCT FROM k.source_ts)),
flagged AS (SELECT * FROM unlogged_flags WHERE change_type = 'U' OR target_table = 'APP_SKILLS'),
polled AS (SELECT * FROM inserts UNION ALL SELECT * FROM flagged),
vanished AS (
    SELECT *, NULL::TIMESTAMP AS source_ts, 'silent-disappear' AS cdc_status, 'D' AS change_type
    FROM (SELECT target_table, pk_value AS row_pk
          FROM pk_snapshot JOIN specs USING (target_table) WHERE swept
          EXCEPT SELECT target_table, row_pk FROM src
          EXCEPT SELECT target_table, row_pk FROM change_log
                 WHERE change_type = 'D' AND cdcstatus_observed = 'silent-disappear'))"""

# Heartbeats with their previous values, the derived ticks, and each table's latest heartbeat.
TICK_CTES = """
steps AS (
    SELECT *, lag(max_source_ts) OVER w AS prev_max_source_ts,
           lag(observed_at) OVER w AS prev_observed_at,
           date_diff('second', lag(observed_at) OVER w, observed_at) AS interval_sec,
           lead(heartbeat_id) OVER w IS NULL AS is_newest,
           date_diff('second', max_source_ts, observed_at) AS true_staleness
    FROM heartbeat_log WINDOW w AS (PARTITION BY target_table ORDER BY observed_at, heartbeat_id)),
gap_counts AS (
    SELECT *, count(*) FILTER (interval_sec > 90) OVER (
        PARTITION BY target_table ORDER BY observed_at, heartbeat_id) AS gaps
    FROM steps),
ticks AS (
    SELECT *, lag(observed_at) OVER w AS prev_tick_observed_at,
           date_diff('second', lag(observed_at) OVER w, observed_at) AS cycle_sec,
           gaps > lag(gaps) OVER w AS blind,
           epoch_us(max_source_ts) - epoch_us(prev_max_source_ts) AS jump_us
    FROM gap_counts WHERE max_source_ts > prev_max_source_ts
    WINDOW w AS (PARTITION BY target_table ORDER BY observed_at, heartbeat_id)),
newest AS (SELECT * FROM steps WHERE is_newest)"""

# Deduplicate the change log, keeping the earliest row per event and its number of occurrences.
FIRST_EVENTS_CTE = """
first_events AS (
    SELECT *, count(*) OVER (identity) AS copies FROM change_log
    WINDOW identity AS (PARTITION BY target_table, row_pk, change_type, source_lastupdateddate)
    QUALIFY row_number() OVER (identity ORDER BY observed_at, change_id) = 1)"""


def events_sql(relation: str) -> str:
    """Build a query that projects a relation over `PENDING_CTES` to the change log schema."""
    return f"""
WITH {PENDING_CTES}
SELECT left(sha256(to_json([target_table, row_pk, change_type, source_ts::VARCHAR, cdc_status,
                            ({AS_OF})::VARCHAR])::VARCHAR), 32) AS change_id,
       target_table, change_type, row_pk, source_ts AS source_lastupdateddate,
       cdc_status AS cdcstatus_observed, {AS_OF} AS observed_at,
       date_diff('second', source_ts, {AS_OF}) AS observation_latency_sec
FROM {relation}"""
