"""Profile a table to decide whether it can be watched, and with which key and timestamp columns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, TimestampNTZType, TimestampType

from stampwatch.frames import create_local_df, union_by_name
from stampwatch.functions import named_column
from stampwatch.functions.keys import all_not_null
from stampwatch.functions.times import timestamp_ntz_literal, to_utc_ntz
from stampwatch.model import COUNT, TEXT, build_schema

# HyperLogLog sketches with 2**16 registers estimate distinct counts with a 0.4% standard error.
DISTINCT_SKETCH_BITS = 16

# Per-partition sketches are first merged into this many groups, so no task receives them all.
SKETCH_GROUPS = 512


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def key_profile(source: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness statistics for the given key columns.

    Rows with a null in any key column are counted separately and excluded from `uniqueness`.
    """
    key_parts = [
        named_column(name).alias(f"_part{i}") for i, name in enumerate(key_columns)
    ]
    key_counts = source.groupBy(*key_parts).agg(F.count("*").alias("n"))
    non_null_key_rows = F.when(all_not_null(key_counts.columns[:-1]), F.col("n"))
    stats = key_counts.agg(
        _sum_or_zero(F.col("n")).alias("row_count"),
        _sum_or_zero(non_null_key_rows).alias("keyed_rows"),
        F.count(non_null_key_rows).alias("distinct_keys"),
        F.coalesce(F.max(non_null_key_rows), F.lit(0)).alias("max_rows_per_key"),
    )
    return stats.withColumn("key_columns", F.lit(",".join(key_columns))).selectExpr(
        "key_columns",
        "row_count",
        "row_count - keyed_rows AS null_key_rows",
        "distinct_keys",
        "keyed_rows - distinct_keys AS duplicate_rows",
        "max_rows_per_key",
        "try_divide(distinct_keys, keyed_rows) AS uniqueness",
        "distinct_keys = row_count AS is_key",
    )


def estimate_distinct(hashes: DataFrame) -> DataFrame:
    """Estimate the distinct count of each column of 64-bit hashes.

    Returns one row per column: `place` (its index), `row_count`, `null_count`, `approx_distinct`.
    """
    sketch_exprs = ", ".join(
        f"(count({name}) AS filled, hll_sketch_agg({name}, {DISTINCT_SKETCH_BITS}) AS sketch)"
        for name in hashes.columns
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        hashes.groupBy(F.spark_partition_id() % SKETCH_GROUPS)
        .agg(F.count("*").alias("n"), F.expr(f"array({sketch_exprs})").alias("columns"))
        .select("n", F.posexplode("columns").alias("place", "column"))
        .select("n", "place", "column.*")
        .groupBy("place")
        .agg(
            F.sum("n").alias("row_count"),
            (F.sum("n") - F.sum("filled")).alias("null_count"),
            F.least(estimate, F.sum("filled")).alias("approx_distinct"),
        )
    )


def key_profile_approx(source: DataFrame) -> DataFrame:
    """Count nulls and estimate distinct values per column in one scan, without shuffling rows."""
    columns = [named_column(name) for name in source.columns]
    hashes = [
        F.when(c.isNotNull(), F.xxhash64(c)).alias(f"_{i}")
        for i, c in enumerate(columns)
    ]
    names_df = create_local_df(
        source.sparkSession,
        enumerate(name.lower() for name in source.columns),
        build_schema(place=COUNT, column_name=TEXT),
    )
    estimates = estimate_distinct(source.select(hashes))
    return names_df.join(estimates, "place", "left").drop("place").fillna(0)


def timestamp_profile(source: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row of statistics per timestamp column.

    A low `distinct_count` with a high `top_count` indicates bulk rewrites.
    """
    timestamp = F.col("moment")
    non_null_rows = F.when(timestamp.isNotNull(), F.col("n"))
    most_frequent_first = F.when(
        timestamp.isNotNull(), F.struct(-F.col("n"), timestamp)
    )
    aggregates = [
        _sum_or_zero(F.col("n")).alias("row_count"),
        _sum_or_zero(F.when(timestamp.isNull(), F.col("n"))).alias("null_count"),
        F.count(timestamp).alias("distinct_count"),
        F.min(timestamp).alias("min_ts"),
        F.max(timestamp).alias("max_ts"),
        _sum_or_zero(
            F.when(timestamp > timestamp_ntz_literal(as_of), F.col("n"))
        ).alias("future_count"),
        F.min_by(timestamp, most_frequent_first).alias("top_ts"),
        F.coalesce(F.max(non_null_rows), F.lit(0)).alias("top_count"),
    ]

    def profile_column(name, column):
        counts = source.groupBy(column.alias("moment")).agg(F.count("*").alias("n"))
        return counts.agg(F.lit(name.lower()).alias("column_name"), *aggregates)

    profiles = [
        profile_column(field.name, to_utc_ntz(named_column(field.name), field.dataType))
        for field in source.schema
        if isinstance(field.dataType, TimestampNTZType | TimestampType)
    ]
    return (
        union_by_name(profiles)
        if profiles
        else profile_column("", timestamp_ntz_literal(None)).limit(0)
    )


def is_integral_column(source: DataFrame, name: str) -> bool:
    data_type = source.select(named_column(name)).schema[0].dataType
    return (
        isinstance(data_type, IntegralType)
        or isinstance(data_type, DecimalType)
        and not data_type.scale
    )


def key_inversion_rate(
    source: DataFrame, id_columns: Sequence[str], timestamp_column: str
) -> DataFrame:
    """For each 64-bit ID column, measure how often the timestamp decreases between consecutive IDs.

    Only a column with no inversions can serve as a watermark. To avoid a global sort, IDs are
    merged into ranges of 2**16, those into ranges 2**16 times as wide, and so on. Each merge
    compares only the boundaries of adjacent ranges.
    """
    for name in id_columns:
        if not is_integral_column(source, name):
            raise TypeError(f"the values of {name} are not whole numbers")
    id_timestamps = union_by_name(
        source.select(
            F.lit(name).alias("key_column"),
            named_column(name).cast("long").alias("position"),
            named_column(timestamp_column).alias("moment"),
        ).dropna()
        for name in id_columns
    )
    ranges = id_timestamps.groupBy("position", "key_column").agg(
        F.count("*").alias("n"),
        F.lit(0).alias("inversions"),
        F.min("moment").alias("first"),
        F.max("moment").alias("last"),
    )
    for parent_range in [*[F.shiftright("position", 16)] * 3, F.lit(0)]:
        ranges = _merge_ranges(ranges, parent_range)
    zero_counts = create_local_df(
        source.sparkSession,
        [(name, 0, 0) for name in id_columns],
        build_schema(key_column=TEXT, n=COUNT, inversions=COUNT),
    )
    totals = (
        union_by_name([ranges, zero_counts])
        .groupBy("key_column")
        .agg(
            F.greatest(F.sum("n") - 1, F.lit(0)).alias("pair_count"),
            F.sum("inversions").alias("inversion_count"),
        )
    )
    return totals.withColumn(
        "inversion_rate", F.try_divide("inversion_count", "pair_count")
    )


def _merge_ranges(ranges: DataFrame, parent_range: Column) -> DataFrame:
    window = Window.partitionBy("wider", "key_column").orderBy("position")
    return (
        ranges.withColumn("wider", parent_range)
        .withColumn("falls", F.col("first") < F.lag("last").over(window))
        .groupBy("wider", "key_column")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("inversions") + F.count_if("falls")).alias("inversions"),
            F.min_by("first", "position").alias("first"),
            F.max_by("last", "position").alias("last"),
        )
        .withColumnRenamed("wider", "position")
    )
