"""DuckDB SQL equivalents of the queries in `maintenance`."""

from stampwatch.queries.common_sql import AS_OF, DAY_AGO, FIRST_EVENTS_CTE

ADVANCE_WATERMARKS = f"""
WITH newest AS (
    SELECT target_table, source_ts_column AS watermark_column, max_source_ts FROM heartbeat_log
    QUALIFY max_source_ts IS NOT NULL AND row_number() OVER (
        PARTITION BY target_table, source_ts_column
        ORDER BY observed_at DESC, heartbeat_id DESC) = 1)
SELECT target_table, watermark_column, last_seen_max_value,
       coalesce(max_source_ts, last_seen_at) AS last_seen_at,
       if(max_source_ts IS NULL, w.updated_at, {AS_OF}) AS updated_at,
       CASE WHEN max_source_ts IS NULL THEN 'kept' WHEN w.updated_at IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM watermark_state w FULL JOIN newest USING (target_table, watermark_column)"""

TIER_ROWS = """
SELECT tier, target_table, change_type,
       CASE tier WHEN 'detail' THEN observed_at WHEN 'hourly' THEN date_trunc('hour', observed_at)
                 ELSE date_trunc('day', observed_at) END AS period_start,
       if(tier = 'detail', change_id, NULL) AS change_id, count(*) AS event_count,
       count(observation_latency_sec) AS latency_count,
       sum(observation_latency_sec)::BIGINT AS sum_latency_sec,
       max(observation_latency_sec) AS max_latency_sec
FROM tiered GROUP BY 1, 2, 3, 4, 5"""

RETENTION_TIERS = f"""
WITH tiered AS (
    SELECT *, CASE WHEN observed_at > {AS_OF} - INTERVAL 30 DAY THEN 'detail'
                   WHEN observed_at > {AS_OF} - INTERVAL 90 DAY THEN 'hourly'
                   ELSE 'daily' END AS tier
    FROM change_log WHERE observed_at > {AS_OF} - INTERVAL 365 DAY)
{TIER_ROWS}"""

COMPACT_CHANGE_LOG = f"""
WITH {FIRST_EVENTS_CTE}
SELECT * EXCLUDE (copies) FROM first_events
QUALIFY observed_at > {AS_OF} - INTERVAL 30 DAY OR source_lastupdateddate IS NULL
     OR source_lastupdateddate = max(source_lastupdateddate) OVER (
            PARTITION BY target_table, row_pk, change_type)"""

PRUNE_SEEN_KEYS = f"""
WITH seen AS (
    SELECT target_table, pk_value, min(first_seen_at) AS first_seen_at FROM seen_pks GROUP BY ALL)
SELECT * FROM seen
WHERE target_table <> 'ACTIVITY_FACT' OR first_seen_at > {DAY_AGO} OR EXISTS (
    SELECT 1 FROM activity_fact
    WHERE activitykey::VARCHAR = pk_value AND actdatetime > {DAY_AGO})"""

MAINTAIN_STATE = f"""
WITH counted(target_table, kind) AS (
    SELECT target_table, if(observed_at > {AS_OF} - INTERVAL 365 DAY, 'tiered', 'older')
    FROM change_log
    UNION ALL SELECT target_table, 'left' FROM ({COMPACT_CHANGE_LOG})
    UNION ALL SELECT target_table, 'seen' FROM ({PRUNE_SEEN_KEYS})
    UNION ALL SELECT target_table, NULL FROM seen_pks)
SELECT target_table, count(*) FILTER (kind IN ('tiered', 'older')) AS summarised_events,
       count(*) FILTER (kind = 'tiered') AS tier_events,
       count(*) FILTER (kind = 'left') AS log_rows, count(*) FILTER (kind = 'seen') AS seen_rows
FROM counted GROUP BY ALL"""

ZONE_SKEW_REPAIR = """
WITH errors(log_name, target_table, observed_at, seconds_off) AS (
    SELECT 'change_log', target_table, observed_at,
           observation_latency_sec - date_diff('second', source_lastupdateddate, observed_at)
    FROM change_log
    UNION ALL
    SELECT 'heartbeat_log', target_table, observed_at,
           staleness_sec - date_diff('second', max_source_ts, observed_at)
    FROM heartbeat_log)
SELECT log_name, target_table, seconds_off // 3600 AS offset_hours, count(*) AS rows_repaired,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM errors WHERE seconds_off <> 0 AND seconds_off % 3600 = 0 GROUP BY ALL"""
