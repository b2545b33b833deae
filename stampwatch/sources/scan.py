"""Read watched tables and normalize them to the schema shared by all detectors."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.functions import named_column
from stampwatch.functions.keys import key_string
from stampwatch.functions.times import to_utc_ntz
from stampwatch.session import parallel_map
from stampwatch.sources.watch_list import TableSpec, WatchList


class MissingColumnError(ValueError):
    """Raised when a source is missing a column configured in the watch list."""


def read_source(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read all columns of a watched table.

    Missing or corrupt files fail the read regardless of session settings, because skipping them
    would make their rows look deleted.
    """
    strict_options = {"ignoreMissingFiles": "false", "ignoreCorruptFiles": "false"}
    reader = spark.read.options(
        **({} if spec.format == "jdbc" else strict_options)
    ).options(**spec.options)
    if spec.format == "table":
        return reader.table(spec.location)
    return reader.format(spec.format).load(spec.location)


def scan_source(
    source: DataFrame, spec: TableSpec, observed_at: str | None = None
) -> DataFrame:
    """Project a batch or streaming source to target_table, row_pk, source_ts and cdc_status.

    If the source records when each row was read, as captures do, pass that column as `observed_at`.
    """
    column_types = {field.name.lower(): field.dataType for field in source.schema}
    required_cols = [*spec.key_columns, spec.ts_col, spec.status_col, observed_at]
    missing_cols = [
        name for name in required_cols if name and name.lower() not in column_types
    ]
    if missing_cols:
        raise MissingColumnError(f"{spec.name} has no column {', '.join(missing_cols)}")

    def to_utc(name, timezone="UTC"):
        return to_utc_ntz(named_column(name), column_types[name.lower()], timezone)

    cdc_status = F.lit(None) if spec.is_fact else named_column(spec.status_col)
    return source.select(
        F.lit(spec.name).alias("target_table"),
        key_string(*map(named_column, spec.key_columns)).alias("row_pk"),
        to_utc(spec.ts_col, spec.stamp_zone).alias("source_ts"),
        cdc_status.cast("string").alias("cdc_status"),
        *([to_utc(observed_at).alias("observed_at")] if observed_at else []),
    )


def scan_watch_set(spark: SparkSession, specs: WatchList) -> DataFrame:
    """Scan and union all watched tables, keeping duplicates, null keys and null timestamps."""
    return union_by_name(
        parallel_map(lambda spec: scan_source(read_source(spark, spec), spec), specs)
    )


def report_per_source(
    spark: SparkSession,
    specs: WatchList,
    report_fn: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    """Run a report on each full source table and union the results with a lowercase `table_name`."""

    def build_table_report(spec):
        table_name = F.lit(spec.name.lower()).alias("table_name")
        return report_fn(read_source(spark, spec), spec).select(table_name, "*")

    return union_by_name(parallel_map(build_table_report, specs))
