"""Mergeable daily summaries of the change log that remain queryable after raw events expire."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.operators.latency import LATENCY

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
KEY_SKETCH_BITS = 14

# A KLL sketch of this size stays below 25 KB, with a rank error within 0.35% at 99% confidence.
LATENCY_SKETCH_SIZE = 800

ALL_TABLES = "*"


def _group_by_table_and_day(changes: DataFrame):
    return changes.groupBy(F.to_date("observed_at").alias("change_day"), "target_table")


def daily_key_summaries(changes: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of the keys per table and UTC day."""
    return _group_by_table_and_day(changes).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(F.xxhash64("row_pk"), KEY_SKETCH_BITS).alias("key_sketch"),
    )


def merge_key_summaries(summaries: DataFrame) -> DataFrame:
    """Merge `daily_key_summaries` rows into one row per table and day."""
    return summaries.groupBy("change_day", "target_table").agg(
        F.sum("event_count").alias("event_count"),
        F.hll_union_agg("key_sketch").alias("key_sketch"),
    )


def changed_keys(
    summaries: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct changed keys over trailing windows ending on each summarised day."""
    # Each window partition has only one row per calendar day.
    daily_window = Window.partitionBy("target_table").orderBy(F.unix_date("change_day"))

    def estimate_distinct_keys(days):
        merged_sketch = F.hll_union_agg("key_sketch").over(
            daily_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"keys_{days}d")

    return summaries.select(
        "target_table",
        "change_day",
        "event_count",
        *map(estimate_distinct_keys, window_days),
    )


def latency_summary_aggs() -> list[Column]:
    """Return the aggregate expressions that build a mergeable summary of event latencies."""
    return [
        F.count(LATENCY).alias("latency_count"),
        F.sum(F.col(LATENCY).cast("double")).alias("sum_latency_sec"),
        F.max(LATENCY).alias("max_latency_sec"),
        F.kll_sketch_agg_bigint(LATENCY, LATENCY_SKETCH_SIZE).alias("latency_sketch"),
    ]


def latency_summary_merge_aggs() -> dict[str, Column]:
    """Return aggregates, by column name, that merge `latency_summary_aggs` rows and keep the schema."""
    return {
        "latency_count": F.sum("latency_count"),
        "sum_latency_sec": F.sum("sum_latency_sec"),
        "max_latency_sec": F.max("max_latency_sec"),
        "latency_sketch": F.kll_merge_agg_bigint("latency_sketch", LATENCY_SKETCH_SIZE),
    }


def with_latency_percentiles(summaries: DataFrame) -> DataFrame:
    """Add estimated p50 and p95 latencies, which are null for summaries with no latencies."""
    quantiles = F.kll_sketch_get_quantile_bigint("latency_sketch", F.lit([0.5, 0.95]))
    percentiles = F.col("_percentiles")
    return (
        summaries.withColumn(
            "_percentiles", F.when(F.col("latency_count") > 0, quantiles)
        )
        .withColumns(
            {
                "p50_latency_sec": percentiles[0].cast("double"),
                "p95_latency_sec": percentiles[1].cast("double"),
            }
        )
        .drop("_percentiles")
    )


def daily_latency_summaries(changes: DataFrame) -> DataFrame:
    """Compute `latency_summary_aggs` per table and UTC day over events with a non-null latency."""
    return _group_by_table_and_day(changes.where(F.isnotnull(LATENCY))).agg(
        *latency_summary_aggs()
    )


def merge_latency_summaries(summaries: DataFrame) -> DataFrame:
    """Merge `daily_latency_summaries` rows into one row per table and day."""
    merge_aggs = [agg.alias(name) for name, agg in latency_summary_merge_aggs().items()]
    return summaries.groupBy("change_day", "target_table").agg(*merge_aggs)


def monthly_latency(summaries: DataFrame) -> DataFrame:
    """Roll up latency by month and table, with a monthly total across all tables labelled `*`."""
    with_month = summaries.withColumn("month_start", F.trunc("change_day", "month"))
    group_cols = ["month_start", "target_table"]
    merged = with_month.groupingSets([group_cols, ["month_start"]], *group_cols).agg(
        *[agg.alias(name) for name, agg in latency_summary_merge_aggs().items()]
    )
    return with_latency_percentiles(merged).select(
        "month_start",
        F.coalesce("target_table", F.lit(ALL_TABLES)).alias("target_table"),
        "latency_count",
        "p50_latency_sec",
        "p95_latency_sec",
        "max_latency_sec",
    )


def find_hot_keys(changes: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Find the change log's hot keys (heavy hitters) without shuffling all of its keys.

    `threshold` is a fraction of all events. Every key above it is reported, none below half of it
    is, and the count error is under a quarter of it. Each partition builds a top-k sketch and emits
    the keys above `threshold / 5` of its own rows, so the errors sum to the same overall fraction.
    """
    total_rows = changes.count()
    top_k = int(10 / threshold)
    max_items_tracked = int(20 / threshold)
    encoded_key = F.concat_ws(
        ":", F.length("target_table"), F.concat("target_table", "row_pk")
    )
    per_partition = (
        changes.select(F.spark_partition_id().alias("task"), encoded_key.alias("key"))
        .groupBy("task")
        .agg(
            F.count("*").alias("task_rows"),
            F.expr(f"approx_top_k(key, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
    )
    hot_keys = (
        per_partition.select("task_rows", F.inline("frequent"))
        .where(F.col("count") >= F.col("task_rows") * threshold / 5)
        .groupBy("item")
        .agg(F.sum("count").alias("approx_events"))
        .where(F.col("approx_events") >= 0.75 * threshold * total_rows)
    )
    key_parts = F.split("item", ":", 2)
    table_name_length = key_parts[0].cast("int")
    table_and_pk = key_parts[1]
    return hot_keys.select(
        F.left(table_and_pk, table_name_length).alias("target_table"),
        F.substr(table_and_pk, table_name_length + 1).alias("row_pk"),
        "approx_events",
        F.lit(total_rows).cast("long").alias("log_rows"),
    )
