"""The results of `changes`, as DuckDB SQL."""

from stampwatch.queries.common_sql import DAY_AGO, FIRST_EVENTS_CTE, WEEK_AGO

# The sorted `latencies` stand for the percentiles that are estimated from them.
_SORTED_LATENCIES = """list(observation_latency_sec ORDER BY observation_latency_sec)
           FILTER (observation_latency_sec IS NOT NULL) AS latencies"""

VOLUME_AGGREGATES = f"""count(*) AS event_count, avg(observation_latency_sec) AS avg_latency_sec,
       max(observation_latency_sec) AS max_latency_sec, {_SORTED_LATENCIES}"""

CHANGE_VOLUME_LATENCIES = f"""
SELECT target_table, change_type, {VOLUME_AGGREGATES}
FROM change_log WHERE observed_at > {DAY_AGO} GROUP BY ALL"""

MONTHLY_LATENCIES = f"""
SELECT date_trunc('month', observed_at)::DATE AS month_start, name AS target_table,
       count(*) AS latency_count, max(observation_latency_sec) AS max_latency_sec,
       {_SORTED_LATENCIES}
FROM (SELECT *, unnest([target_table, '*']) AS name FROM change_log)
WHERE observation_latency_sec IS NOT NULL GROUP BY month_start, name"""

LAG_BREACHES = f"""
SELECT * EXCLUDE (change_id) FROM change_log
WHERE observed_at > {DAY_AGO} AND observation_latency_sec > 1800
ORDER BY observation_latency_sec DESC"""

BREACH_ATTRIBUTION = """
WITH polls AS (
    SELECT * FROM run_log
    WHERE task_kind = 'heartbeat_and_changes' AND status = 'OK' AND finished_at IS NOT NULL)
SELECT change_id, c.target_table, observed_at, observation_latency_sec,
       finished_at AS prev_poll_at, date_diff('second', finished_at, observed_at) AS blind_sec,
       CASE WHEN finished_at IS NULL THEN 'unknown'
            WHEN blind_sec > 90 AND observation_latency_sec - blind_sec <= 1800 THEN 'poller'
            ELSE 'upstream' END AS cause
FROM change_log c ASOF LEFT JOIN polls p
  ON p.target_table = c.target_table AND c.observed_at > p.finished_at
WHERE observation_latency_sec > 1800"""

BULK_RESTAMPS = """
WITH updates AS (
    SELECT *, min(source_lastupdateddate) OVER (PARTITION BY target_table, row_pk) AS first_stamp
    FROM change_log WHERE change_type = 'U' AND source_lastupdateddate IS NOT NULL),
loads AS (
    SELECT target_table, source_lastupdateddate, count(DISTINCT row_pk) AS key_count,
           count(DISTINCT row_pk) FILTER (first_stamp < source_lastupdateddate) AS relogged_keys,
           min(observed_at) AS first_observed_at
    FROM updates GROUP BY ALL)
SELECT target_table, source_lastupdateddate, key_count,
       median(key_count) OVER (PARTITION BY target_table) AS median_key_count,
       relogged_keys, first_observed_at
FROM loads QUALIFY key_count > 10 * median_key_count"""

KEY_LIFECYCLE = f"""
WITH {FIRST_EVENTS_CTE}
SELECT target_table, row_pk, count(*) AS event_count, sum(copies - 1)::BIGINT AS repeat_count,
       count(*) FILTER (change_type = 'U') AS update_count,
       min(observed_at) FILTER (change_type = 'I') AS inserted_at,
       max(observed_at) FILTER (change_type = 'D') AS deleted_at,
       first(change_type ORDER BY observed_at DESC,
             list_position(['D', 'U', 'I'], change_type) NULLS LAST, change_type)
           AS last_change_type,
       max(observed_at) AS last_observed_at
FROM first_events GROUP BY ALL"""

EVENTS_PER_KEY = (
    "SELECT target_table, row_pk, count(*) AS events FROM change_log GROUP BY ALL"
)

EXACT_CHANGED_KEYS = """
WITH dated AS (SELECT target_table, row_pk, observed_at::DATE AS change_day FROM change_log),
days AS (SELECT target_table, change_day, count(*) AS event_count FROM dated GROUP BY ALL)
SELECT d.target_table, d.change_day, event_count,
       count(DISTINCT row_pk) FILTER (e.change_day = d.change_day) AS keys_1d,
       count(DISTINCT row_pk) FILTER (e.change_day > d.change_day - 7) AS keys_7d,
       count(DISTINCT row_pk) AS keys_30d
FROM days d JOIN dated e
  ON e.target_table = d.target_table AND e.change_day BETWEEN d.change_day - 29 AND d.change_day
GROUP BY ALL"""

# The events to be judged, with the one limit for all that a model has to match.
SINGLE_LATENCY_LIMIT = f"""
WITH stamped AS (
    SELECT *, date_diff('second', source_lastupdateddate, observed_at) AS latency_sec
    FROM change_log WHERE source_lastupdateddate IS NOT NULL),
judged AS (
    SELECT change_id, target_table, latency_sec,
           (SELECT quantile_cont(latency_sec, 0.95) FROM stamped WHERE observed_at <= {WEEK_AGO})
               AS limit_sec
    FROM stamped WHERE observed_at > {WEEK_AGO})
SELECT * FROM judged WHERE limit_sec IS NOT NULL"""
