"""Partition layout and partition pruning for state tables.

Filters on TIMESTAMP_NTZ columns are not pushed down to Parquet, so logs are partitioned by month
and each row also has a date column for row group skipping. The two tables that every poll reads
are partitioned by watched table, and the change log also by change type. Those partition values
come from `slugify`; the original values remain in the rows.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from stampwatch.functions.times import to_naive_utc, timestamp_ntz_literal, to_utc_ntz
from stampwatch.model import (
    CHANGE_LOG,
    HEARTBEAT_LOG,
    RUN_LOG,
    SEEN_PKS,
    TEXT,
    TIME,
    StateTable,
)
from stampwatch.sources.watch_list import WatchList, is_watched
from stampwatch.state.folders import MAX_SLUG_CHARS, Folder, slugify

# ID of the append that wrote a row. Rewrites preserve it so that maintenance jobs can distinguish
# new rows from those already counted.
ARRIVAL = "arrival"

MONTH, DAY = "log_month", "log_day"
OF_TYPE, OF_TABLE = "of_type", "of_table"

PARTITION_COLUMNS = {
    RUN_LOG: [MONTH],
    HEARTBEAT_LOG: [MONTH],
    CHANGE_LOG: [MONTH, OF_TYPE, OF_TABLE],
    SEEN_PKS: [OF_TABLE],
}

_SLUG_SOURCE_COLUMNS = {OF_TYPE: "change_type", OF_TABLE: "target_table"}


def write_rows(
    table: StateTable, folder: Folder, rows: DataFrame, arrival_id: str
) -> None:
    """Append rows in the table's schema. A null in a required column aborts the whole write."""
    input_types = {field.name.lower(): field.dataType for field in rows.schema}
    missing_cols = [name for name in table.columns if name not in input_types]
    if missing_cols:
        raise ValueError(f"rows for {table.name} lack {', '.join(missing_cols)}")

    def cast_and_validate(field: StructField) -> Column | str:
        if (
            input_types[field.name] == field.dataType
            and field.name not in table.required
        ):
            return field.name
        if field.dataType == TIME:
            value = to_utc_ntz(field.name, input_types[field.name])
        else:
            value = F.col(field.name).cast(field.dataType)
        if field.name in table.required:
            value = F.coalesce(
                value, F.raise_error(f"{table.name}.{field.name} must not be null")
            )
        return value.alias(field.name)

    partition_cols = PARTITION_COLUMNS.get(table, [])
    slug_template = (
        f"left(lower(regexp_replace({{}}, '[^A-Za-z0-9]', '')), {MAX_SLUG_CHARS})"
    )
    derived_exprs = [
        f"nvl(nullif({slug_template.format(column)}, ''), '{slugify('')}') AS {name}"
        for name, column in _SLUG_SOURCE_COLUMNS.items()
        if name in partition_cols
    ]
    if table.is_log:
        day = f"date({table.time_column})"
        derived_exprs += [f"{day} AS {DAY}", f"trunc({day}, 'month') AS {MONTH}"]
    arrival_col = (
        ARRIVAL if ARRIVAL in input_types else F.lit(arrival_id).alias(ARRIVAL)
    )
    output_df = rows.select(
        *map(cast_and_validate, table.schema), arrival_col
    ).selectExpr("*", *derived_exprs)
    folder.append(output_df, partition_by=partition_cols)


def read_rows(
    table: StateTable,
    folder: Folder,
    since: datetime | None = None,
    specs: WatchList | None = None,
    change_types: Collection[str] | None = None,
) -> DataFrame:
    """Read rows with their `ARRIVAL` column, pruning partitions and row groups.

    The result may include rows that do not match; apply `filter_rows` for exact filtering.
    """
    partition_cols = PARTITION_COLUMNS.get(table, [])
    filters = ["true"]
    extra_cols = [ARRIVAL, *[DAY] * table.is_log, *partition_cols]
    extra_fields = [
        StructField(name, DateType() if name in (DAY, MONTH) else TEXT)
        for name in extra_cols
    ]
    if since and table.is_log:
        day = to_naive_utc(since).date()
        filters += [f"{MONTH} >= DATE '{day.replace(day=1)}'", f"{DAY} >= DATE '{day}'"]
    for name, values in {
        OF_TYPE: change_types,
        OF_TABLE: [s.name for s in specs or ()],
    }.items():
        if values and name in partition_cols:
            filters.append(
                f"{name} IN ({', '.join(repr(slugify(value)) for value in values)})"
            )
    rows = folder.read(StructType([*table.schema, *extra_fields]))
    return rows.where(" AND ".join(filters)).selectExpr(*table.columns, ARRIVAL)


def filter_rows(
    rows: DataFrame,
    table: StateTable,
    since: datetime | None = None,
    specs: WatchList | None = None,
    change_types: Collection[str] | None = None,
) -> DataFrame:
    """Filter rows by inclusive start time, watched table and change type."""
    if since:
        rows = rows.where(F.col(table.time_column) >= timestamp_ntz_literal(since))
    if specs is not None:
        rows = rows.where(is_watched(specs))
    if change_types is not None:
        rows = rows.where(F.col("change_type").isin(list(change_types)))
    return rows


def in_storage_order(rows: DataFrame, log: StateTable) -> DataFrame:
    """Range-partition a log by partition columns and day, for fewer files and better skipping."""
    day = F.to_date(log.time_column)
    partition_cols = [
        _SLUG_SOURCE_COLUMNS[name]
        for name in PARTITION_COLUMNS[log]
        if name in _SLUG_SOURCE_COLUMNS
    ]
    range_cols = [
        F.trunc(day, "month"),
        *partition_cols,
        day,
        "target_table",
        log.id_column,
    ]
    return rows.repartitionByRange(*range_cols)
