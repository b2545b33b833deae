"""DuckDB SQL equivalents of the queries in `downstream`."""

from stampwatch.queries.common_sql import TICK_CTES, WEEK_AGO

_PARSED_EXPORT_CTES = r"""
split AS (
    SELECT *, regexp_extract(lastupdateddate,
        '^(\d{4}-\d\d-\d\d[T ](\d\d):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?$',
        ['local', 'hour', 'sign', 'hours', 'minutes']) AS part
    FROM notes_replica),
offsets AS (
    SELECT *, try_cast(part.local AS TIMESTAMP) AS local_ts,
           coalesce(try_cast(part.hours AS INTEGER) * 60 + try_cast(part.minutes AS INTEGER), 0)
               AS minutes_off,
           local_ts - to_minutes(if(part.sign = '-', -minutes_off, minutes_off)) AS utc_ts
    FROM split),
parsed AS (
    SELECT *, if(part.hour < '24' AND part.minutes < '60' AND minutes_off <= 18 * 60
                 AND year(local_ts) > 0 AND year(utc_ts) BETWEEN 1 AND 9999, utc_ts, NULL)
                  AS stamp_utc
    FROM offsets)"""

LOAD_REPLICA_EXPORT = f"""
WITH {_PARSED_EXPORT_CTES}
SELECT noteid, loaded_at, lastupdateddate AS stamp_text, stamp_utc,
       CASE WHEN noteid IS NULL THEN 'null_key' WHEN stamp_utc IS NULL THEN 'bad_stamp'
            ELSE 'accepted' END AS outcome
FROM parsed"""

REPLICA_DRIFT = f"""
WITH {_PARSED_EXPORT_CTES},
copies AS (SELECT noteid, max(stamp_utc) AS stamp FROM parsed WHERE noteid IS NOT NULL GROUP BY ALL)
SELECT count(s.noteid) AS source_keys, count(r.noteid) AS replica_keys,
       count(*) FILTER (r.noteid IS NULL) AS missing_keys,
       count(*) FILTER (s.noteid IS NULL) AS extra_keys,
       count(*) FILTER (stamp < lastupdateddate) AS outdated_keys,
       count(*) FILTER (stamp > lastupdateddate) AS ahead_keys,
       count(*) FILTER (stamp = lastupdateddate) AS current_keys,
       count(*) FILTER (s.noteid = r.noteid AND (stamp IS NULL OR lastupdateddate IS NULL))
           AS unknown_keys,
       date_diff('second', max(stamp), max(lastupdateddate)) AS freshness_gap_sec
FROM req_notes s FULL JOIN copies r ON r.noteid = s.noteid"""

REPLICA_INCREMENTAL_REFRESH = """
WITH copies AS (
    SELECT * FROM notes_replica WHERE noteid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY noteid
        ORDER BY loaded_at DESC, notetext DESC NULLS LAST, reqid DESC NULLS LAST) = 1),
touched AS (
    SELECT row_pk FROM change_log WHERE target_table = 'REQ_NOTES'
       AND coalesce(observed_at > (SELECT max(loaded_at) FROM notes_replica), true)),
live AS (SELECT * FROM req_notes WHERE cdcstatus IS DISTINCT FROM 'D')
SELECT noteid, reqid, notetext,
       if(noteid IN (SELECT noteid FROM copies), 'updated', 'inserted') AS action, true AS in_sync
FROM live WHERE noteid::VARCHAR IN (FROM touched)
UNION ALL
SELECT c.noteid, c.reqid, c.notetext, 'kept',
       l.noteid IS NOT NULL AND c.reqid IS NOT DISTINCT FROM l.reqid
           AND c.notetext IS NOT DISTINCT FROM l.notetext
FROM copies c LEFT JOIN live l ON l.noteid = c.noteid
WHERE c.noteid::VARCHAR NOT IN (FROM touched)"""

REFRESH_STRATEGY_INPUTS = f"""
WITH {TICK_CTES},
tables AS (
    SELECT target_table, row_count,
           (SELECT count(*) FROM ticks t
            WHERE t.target_table = n.target_table AND t.observed_at > {WEEK_AGO}) AS tick_count
    FROM newest n),
recent AS (SELECT * FROM change_log WHERE observed_at > {WEEK_AGO})
SELECT target_table, row_count, tick_count, count(DISTINCT row_pk) AS changed_keys,
       count(DISTINCT row_pk) FILTER (change_type = 'I') AS inserted_keys,
       count(DISTINCT row_pk) FILTER (change_type = 'U') AS updated_keys,
       count(DISTINCT row_pk) FILTER (change_type = 'D') AS deleted_keys,
       count(DISTINCT date_trunc('hour', observed_at)) AS active_hours,
       changed_keys / nullif(row_count, 0) AS churn
FROM tables LEFT JOIN recent USING (target_table) GROUP BY target_table, row_count, tick_count"""

REFRESH_PROFILES = """
SELECT target_table, max(row_count) AS max_row_count,
       count(DISTINCT max_source_ts) AS refresh_count,
       (SELECT count(DISTINCT row_pk) FROM change_log c WHERE c.target_table = h.target_table)
           AS changed_keys
FROM heartbeat_log h GROUP BY target_table"""

CO_REFRESH_GROUPS = """
WITH RECURSIVE
stamps AS (SELECT DISTINCT target_table, max_source_ts FROM heartbeat_log),
tables AS (SELECT target_table, count(max_source_ts) AS stamp_count FROM stamps GROUP BY ALL),
sized AS (SELECT * FROM stamps JOIN tables USING (target_table)),
links AS (
    SELECT a.target_table AS one, b.target_table AS other
    FROM sized a JOIN sized b
      ON a.max_source_ts = b.max_source_ts AND a.target_table <> b.target_table
    GROUP BY one, other, a.stamp_count, b.stamp_count
    HAVING 2 * count(*) >= a.stamp_count + b.stamp_count - count(*)),
reach(target_table, member) AS (
    SELECT target_table, target_table FROM tables
    UNION SELECT target_table, other FROM reach JOIN links ON one = member)
SELECT target_table, stamp_count,
       (SELECT count(*) FROM links WHERE one = target_table) AS link_count,
       min(member) AS group_id, count(*) AS group_size
FROM tables JOIN reach USING (target_table) GROUP BY target_table, stamp_count"""

# Per source table: replica table, key column, timestamp column, then the other content columns.
_REPLICA_SPECS = {
    "applicant_tags": "tags_replica tagid lastupdateddate tagapplicant tagdetail tagtag",
    "app_skills": "skills_replica skillid lastupdateddate applicantid skillname yearsused",
    "req_notes": "notes_replica noteid lastupdateddate notetext reqid",
    "activity_fact": "activity_replica activitykey actdatetime actid acttype applicantid",
}


def _reconciliation_sql(
    source: str, replica: str, key_col: str, ts_col: str, *other_cols: str
) -> str:
    content_cols = sorted({ts_col, *other_cols} - {"lastupdateddate"})

    def build_diff_predicate(columns):
        source_sql, replica_sql = (
            f"SELECT {key_col}, {columns} FROM {table}" for table in (source, replica)
        )
        return f"k IN (SELECT {key_col} FROM (({source_sql} EXCEPT {replica_sql}) UNION ({replica_sql} EXCEPT {source_sql})))"

    changed_cols_sql = ", ".join(
        f"if({build_diff_predicate(name)}, '{name}', NULL)" for name in content_cols
    )
    return f"""
SELECT '{source.upper()}' AS target_table, k::VARCHAR AS row_pk,
       CASE WHEN NOT EXISTS (FROM {replica} WHERE {key_col} = k) THEN 'missing'
            WHEN NOT EXISTS (FROM {source} WHERE {key_col} = k) THEN 'extra'
            ELSE 'changed' END AS difference,
       if(k IN (SELECT {key_col} FROM {source} INTERSECT SELECT {key_col} FROM {replica}),
          concat_ws(',', {changed_cols_sql}), NULL) AS changed_columns,
       EXISTS (FROM change_log c WHERE c.target_table = '{source.upper()}' AND c.row_pk = k::VARCHAR
               AND c.observed_at > ALL (SELECT loaded_at FROM {replica})) AS logged
FROM (SELECT {key_col} AS k FROM {source} UNION SELECT {key_col} FROM {replica})
WHERE {build_diff_predicate(", ".join(content_cols))}"""


def _swap_summary_sql(
    source: str, replica: str, key_col: str, ts_col: str, *_: str
) -> str:
    new_keys_sql, old_keys_sql = (
        f"SELECT {key_col} AS k FROM {table}" for table in (source, replica)
    )
    return f"""
SELECT '{source.upper()}' AS target_table, (SELECT count(*) FROM {replica}) AS rows_before,
       count(*) AS rows_after, (SELECT count(k) FROM ({new_keys_sql} EXCEPT {old_keys_sql})) AS keys_added,
       (SELECT count(k) FROM ({old_keys_sql} EXCEPT {new_keys_sql})) AS keys_removed, max({ts_col}) AS max_source_ts
FROM {source}"""


REPLICA_RECONCILIATION = " UNION ALL ".join(
    _reconciliation_sql(source, *spec.split())
    for source, spec in _REPLICA_SPECS.items()
)
REPLICA_ATOMIC_SWAP = " UNION ALL ".join(
    _swap_summary_sql(source, *spec.split()) for source, spec in _REPLICA_SPECS.items()
)
