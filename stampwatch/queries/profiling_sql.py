"""DuckDB SQL equivalents of the queries in `profiling`."""

from itertools import combinations

from stampwatch.queries.common_sql import AS_OF

_CANDIDATE_KEYS = [
    ("activity_fact", "activitykey"),
    ("activity_fact", "actid"),
    ("applicant_tags", "tagid"),
    ("applicant_tags", "tagapplicant,tagtag"),
    ("applicant_tags", "tagapplicant,tagtag,tagdetail"),
    ("app_skills", "skillid"),
    ("req_notes", "noteid"),
]
_TIMESTAMPS = [
    ("activity_fact", "entereddate"),
    ("activity_fact", "actdatetime"),
    ("applicant_tags", "tagdate"),
    ("applicant_tags", "lastupdateddate"),
    ("app_skills", "lastupdateddate"),
    ("req_notes", "notedate"),
    ("req_notes", "lastupdateddate"),
]
_SEARCHED_COLUMNS = {
    "applicant_tags": "cdcstatus lastupdateddate tagapplicant tagdate tagdetail tagid tagtag",
    "activity_fact": "actdatetime actid activitykey acttype applicantid entereddate",
}

KEY_PROFILE = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, '{key}' AS key_columns, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null) AS distinct_keys,
       row_count - null_key_rows - distinct_keys AS duplicate_rows,
       coalesce(max(n) FILTER (NOT has_null), 0) AS max_rows_per_key,
       distinct_keys / nullif(row_count - null_key_rows, 0) AS uniqueness,
       null_key_rows = 0 AND duplicate_rows = 0 AS is_key
FROM (SELECT {key.replace(",", " IS NULL OR ")} IS NULL AS has_null, count(*) AS n
      FROM {table} GROUP BY {key})""" for table, key in _CANDIDATE_KEYS)

TIMESTAMP_PROFILE = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count(ts) AS null_count, count(DISTINCT ts) AS distinct_count,
       min(ts) AS min_ts, max(ts) AS max_ts, count(*) FILTER (ts > {AS_OF}) AS future_count,
       first(ts ORDER BY n DESC, ts) AS top_ts, coalesce(max(n), 0) AS top_count
FROM (SELECT {column} AS ts, count({column}) OVER (PARTITION BY {column}) AS n FROM {table})"""
    for table, column in _TIMESTAMPS
)

KEY_INVERSION_RATE = "\nUNION ALL".join(
    f"""
SELECT '{key}' AS key_column, count(falls) AS pair_count,
       count(*) FILTER (falls) AS inversion_count,
       inversion_count / nullif(pair_count, 0) AS inversion_rate
FROM (SELECT actdatetime < lag(actdatetime) OVER (ORDER BY {key}, actdatetime) AS falls
      FROM activity_fact WHERE {key} IS NOT NULL AND actdatetime IS NOT NULL)"""
    for key in ("activitykey", "actid")
)

_ALL_COLUMN_SETS = "\n    UNION ALL ".join(
    f"SELECT '{table}', {list(key_cols)},"
    f" (SELECT count(*) FROM (SELECT DISTINCT {', '.join(key_cols)} FROM {table})),"
    f" (SELECT count(*) FROM {table})"
    for table, columns in _SEARCHED_COLUMNS.items()
    for size in range(1, len(columns.split()) + 1)
    for key_cols in combinations(columns.split(), size)
)
CANDIDATE_KEY_SEARCH = f"""
WITH column_sets(table_name, names, distinct_keys, row_count) AS (
    {_ALL_COLUMN_SETS}),
qualified AS MATERIALIZED (
    SELECT * FROM column_sets WHERE row_count > 0 AND 1000 * distinct_keys >= 995 * row_count)
SELECT table_name, array_to_string(names, ',') AS key_columns, len(names)::INTEGER AS column_count,
       distinct_keys, row_count
FROM qualified q WHERE NOT EXISTS (
    SELECT 1 FROM qualified s
    WHERE s.table_name = q.table_name AND s.names <> q.names AND list_has_all(q.names, s.names))"""
