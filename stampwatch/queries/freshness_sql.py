"""DuckDB SQL equivalents of the queries in `freshness`."""

from stampwatch.queries.common_sql import DAY_AGO, TICK_CTES, WEEK_AGO

_NEW_YORK_TIME = "(observed_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York')"

CURRENT_FRESHNESS = f"""
WITH {TICK_CTES}
SELECT target_table, source_ts_column, max_source_ts, observed_at, true_staleness AS staleness_sec,
       row_count, cdc_i_count, cdc_u_count, cdc_d_count
FROM newest"""

STALEST_TABLES = f"""
WITH {TICK_CTES}
SELECT row_number() OVER (ORDER BY true_staleness DESC NULLS FIRST, target_table) AS stale_rank,
       target_table, max_source_ts, observed_at, true_staleness AS staleness_sec
FROM newest"""

HEARTBEAT_COVERAGE = """
SELECT target_table, count(*) AS n, min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM heartbeat_log GROUP BY ALL"""

SOURCE_STALLS = f"""
WITH {TICK_CTES},
numbered AS (
    SELECT *, count(*) FILTER (true_staleness IS NULL OR true_staleness <= 1800) OVER (
        PARTITION BY target_table ORDER BY observed_at, heartbeat_id) AS stall
    FROM steps)
SELECT target_table, first(heartbeat_id ORDER BY observed_at, heartbeat_id) AS first_heartbeat_id,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       count(*) AS heartbeat_count, max(true_staleness) AS max_staleness_sec,
       bool_or(is_newest) AS ongoing
FROM numbered WHERE true_staleness > 1800 GROUP BY target_table, stall"""

CDC_TICKS = f"""
WITH {TICK_CTES}
SELECT heartbeat_id, target_table, observed_at AS tick_observed_at,
       max_source_ts AS tick_max_source_ts, prev_max_source_ts, prev_observed_at, interval_sec
FROM ticks"""

CDC_CYCLES = f"""
WITH {TICK_CTES}
SELECT heartbeat_id, target_table, observed_at AS tick_observed_at, prev_tick_observed_at, cycle_sec
FROM ticks"""

_BY_TABLE_TEMPLATE = f"""
WITH {TICK_CTES}
SELECT target_table, count(*) AS tick_count, avg(MEASURE) AS avg_MEASURE,
       quantile_cont(MEASURE, 0.5) AS p50_MEASURE, quantile_cont(MEASURE, 0.95) AS p95_MEASURE,
       max(MEASURE) AS max_MEASURE, min(MEASURE) AS min_MEASURE
FROM ticks WHERE observed_at > {DAY_AGO} AND MEASURE IS NOT NULL GROUP BY ALL"""
CDC_INTERVAL_BY_TABLE = _BY_TABLE_TEMPLATE.replace("MEASURE", "interval_sec")
CDC_CYCLE_BY_TABLE = _BY_TABLE_TEMPLATE.replace("MEASURE", "cycle_sec")

_BY_HOUR_TEMPLATE = f"""
WITH {TICK_CTES}
SELECT target_table, hour({_NEW_YORK_TIME})::INTEGER AS hour_of_day_et, count(*) AS tick_count,
       quantile_cont(MEASURE, 0.5) AS p50_MEASURE, quantile_cont(MEASURE, 0.95) AS p95_MEASURE
FROM ticks WHERE observed_at > {WEEK_AGO} AND MEASURE IS NOT NULL GROUP BY ALL"""
CDC_INTERVAL_BY_HOUR = _BY_HOUR_TEMPLATE.replace("MEASURE", "interval_sec")
CDC_CYCLE_BY_HOUR = _BY_HOUR_TEMPLATE.replace("MEASURE", "cycle_sec")

REFRESH_CYCLE_DISTRIBUTION = f"""
WITH {TICK_CTES},
cycles AS (SELECT *, if(blind, NULL, cycle_sec) AS sec FROM ticks WHERE cycle_sec IS NOT NULL)
SELECT target_table, count(*) FILTER (blind) AS blind_cycles, count(sec) AS cycle_count,
       count(*) FILTER (sec < 180) AS under_3_min,
       count(*) FILTER (sec BETWEEN 180 AND 900) AS from_3_to_15_min,
       count(*) FILTER (sec > 900) AS over_15_min, quantile_cont(sec, 0.5) AS p50_cycle_sec,
       quantile_cont(sec, 0.95) AS p95_cycle_sec, max(sec) AS max_cycle_sec
FROM cycles GROUP BY ALL"""

BUSINESS_HOURS_SLOWDOWN = f"""
WITH {TICK_CTES},
cycles AS (
    SELECT *, isodow({_NEW_YORK_TIME}) <= 5 AND hour({_NEW_YORK_TIME}) BETWEEN 9 AND 16 AS business
    FROM ticks WHERE cycle_sec IS NOT NULL AND observed_at > {WEEK_AGO})
SELECT target_table, count(*) FILTER (business) AS business_cycles,
       count(*) FILTER (NOT business) AS other_cycles,
       median(cycle_sec) FILTER (business) AS business_p50_sec,
       median(cycle_sec) FILTER (NOT business) AS other_p50_sec,
       business_p50_sec / nullif(other_p50_sec, 0) AS slowdown
FROM cycles GROUP BY target_table"""

ADAPTIVE_MISSED_WINDOWS = f"""
WITH {TICK_CTES},
jumps AS (SELECT *, median(jump_us) OVER (PARTITION BY target_table) AS typical_us FROM ticks)
SELECT target_table, count(*) AS tick_count, typical_us / 1e6 AS typical_jump_sec,
       count(*) FILTER (jump_us > 600e6) AS fixed_flags,
       count(*) FILTER (jump_us > 2 * typical_us) AS adaptive_flags,
       count(*) FILTER (jump_us > 600e6 AND jump_us > 2 * typical_us) AS both_flags
FROM jumps GROUP BY target_table, typical_us"""

SOURCE_REGRESSIONS = """
WITH pairs AS (
    SELECT *, lag(row_count) OVER w AS rows_before, lag(max_source_ts) OVER w AS stamp_before
    FROM heartbeat_log WINDOW w AS (PARTITION BY target_table ORDER BY observed_at, heartbeat_id))
SELECT heartbeat_id, target_table, observed_at,
       CASE WHEN row_count = 0 AND rows_before > 0 THEN 'emptied'
            WHEN 10 * row_count < 9 * rows_before THEN 'shrank'
            WHEN max_source_ts < stamp_before THEN 'stamp_fell' END AS kind,
       rows_before - row_count AS rows_lost,
       date_diff('second', max_source_ts, stamp_before) AS stamp_fell_sec
FROM pairs WHERE kind IS NOT NULL"""

PUBLISH_DELAY = f"""
WITH {TICK_CTES},
loads AS (
    SELECT target_table, (true_staleness + greatest(true_staleness - interval_sec, 0)) // 2 AS delay
    FROM ticks WHERE interval_sec <= 90 AND true_staleness >= 0)
SELECT target_table, count(*) AS load_count, quantile_cont(delay, 0.5) AS p50_delay_sec,
       quantile_cont(delay, 0.95) AS p95_delay_sec, max(delay) AS max_delay_sec
FROM loads GROUP BY ALL"""

POLL_INTERVAL_SIZING = f"""
WITH {TICK_CTES},
tried AS (
    SELECT target_table, floor(epoch(observed_at)) AS seen_at,
           unnest([120, 300, 900, 3600])::BIGINT AS poll_interval_sec
    FROM ticks),
waiting AS (SELECT *, ceil(seen_at / poll_interval_sec) * poll_interval_sec AS poll FROM tried)
SELECT target_table, poll_interval_sec, count(*) AS tick_count,
       count(*) - count(DISTINCT poll) AS merged_ticks, avg(poll - seen_at) AS avg_added_latency_sec
FROM waiting GROUP BY ALL"""

# The holdout cycles, with the per-table median baseline that a model must at least match.
MEDIAN_CYCLE_FORECAST = f"""
WITH {TICK_CTES},
medians AS (
    SELECT target_table, median(cycle_sec) AS predicted_cycle_sec
    FROM ticks WHERE NOT blind AND observed_at <= {DAY_AGO} GROUP BY ALL)
SELECT heartbeat_id, target_table, prev_tick_observed_at AS cycle_start,
       cycle_sec AS actual_cycle_sec, predicted_cycle_sec
FROM ticks JOIN medians USING (target_table) WHERE NOT blind AND observed_at > {DAY_AGO}"""
