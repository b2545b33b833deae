"""Change volume and latency over sliding windows, accepting arbitrarily late events.

A windowed aggregation without a watermark would keep every window in executor state indefinitely
and copy each event into all of its windows. Instead, each event is aggregated into one *pane*, a
bucket as long as the slide. Panes are persisted, and the windows a batch affects are recomputed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, DoubleType

from stampwatch.frames import union_by_name
from stampwatch.functions.times import DAY, HOUR, period_index, start_of_period
from stampwatch.model import COUNT, TEXT, TIME, build_schema
from stampwatch.operators import summaries
from stampwatch.operators.latency import LATENCY, VOLUME_KEY
from stampwatch.operators.sequences import last_row_per_group
from stampwatch.streaming.output import Part, StreamOutput

PANES = Part(
    "panes",
    build_schema(
        pane=COUNT,
        target_table=TEXT,
        change_type=TEXT,
        event_count=COUNT,
        latency_count=COUNT,
        sum_latency_sec=DoubleType(),
        max_latency_sec=COUNT,
        latency_sketch=BinaryType(),
    ),
)
WINDOW_UPDATES = Part(
    "windows",
    build_schema(
        window_start=TIME,
        window_end=TIME,
        target_table=TEXT,
        change_type=TEXT,
        event_count=COUNT,
        avg_latency_sec=DoubleType(),
        p50_latency_sec=DoubleType(),
        p95_latency_sec=DoubleType(),
        max_latency_sec=COUNT,
    ),
)
_WINDOW_KEY = ["window_start", *VOLUME_KEY]

# For each series, a single task aggregates the windows that start within this many window lengths.
WINDOWS_PER_BLOCK = 8


def stream_change_volume(
    changes_df: DataFrame,
    output: StreamOutput,
    size: timedelta = DAY,
    slide: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain event counts and latency per window, table and type; see `read_volume_windows`."""
    if size % slide:
        raise ValueError("the window size has to be a multiple of the slide")
    pane = F.col("pane")
    max_offset = size // slide - 1
    derived_columns = {
        "window_start": start_of_period(pane, slide),
        "window_end": start_of_period(pane + max_offset + 1, slide),
        "avg_latency_sec": F.try_divide("sum_latency_sec", "latency_count"),
    }

    def write_batch(batch_df, batch_folder):
        by_pane = batch_df.groupBy(
            period_index("observed_at", slide).alias("pane"), *VOLUME_KEY
        )
        new_panes_df = PANES.store(
            batch_folder,
            by_pane.agg(
                F.count("*").alias("event_count"), *summaries.latency_summary_aggs()
            ),
        )
        min_pane, max_pane = new_panes_df.agg(
            F.min(pane) - max_offset, F.max(pane) + max_offset
        ).first()
        stored_panes_df = output.appended(PANES).where(pane.between(min_pane, max_pane))
        windows_df = _aggregate_sliding_windows(
            union_by_name(
                [new_panes_df.withColumn("touched", F.lit(True)), stored_panes_df]
            ),
            max_offset,
        )
        updated_df = windows_df.where("touched").withColumns(derived_columns)
        WINDOW_UPDATES.store(
            batch_folder, summaries.with_latency_percentiles(updated_df)
        )

    input_df = changes_df.select("observed_at", *VOLUME_KEY, LATENCY)
    reducers = {
        PANES: lambda panes_df: _merge_panes(
            panes_df, _build_merge_aggregations()
        ).orderBy("pane"),
        WINDOW_UPDATES: lambda updates_df: last_row_per_group(
            updates_df, _WINDOW_KEY, ["event_count"]
        ),
    }
    return output.start(input_df, write_batch, reducing=reducers)


def read_volume_windows(output: StreamOutput) -> DataFrame:
    """Return the latest metrics for every window written by `stream_change_volume`."""
    return output.upserted(WINDOW_UPDATES, _WINDOW_KEY, ["event_count"])


def _build_merge_aggregations() -> dict[str, Column]:
    return {
        "event_count": F.sum("event_count"),
        **summaries.latency_summary_merge_aggs(),
    }


def _merge_panes(panes_df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    return panes_df.groupBy("pane", *VOLUME_KEY).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )


def _aggregate_sliding_windows(panes_df: DataFrame, max_offset: int) -> DataFrame:
    """Aggregate each non-empty window over its first `pane` (its key) and the next `max_offset`."""
    aggs = {"touched": F.max("touched"), **_build_merge_aggregations()}
    block_size = WINDOWS_PER_BLOCK * (max_offset + 1)
    window_spec = Window.partitionBy("block", *VOLUME_KEY).orderBy("pane")
    pane = F.col("pane")
    gap = F.col("gap")
    offset = F.col("back")
    # A pane near the start of its block also belongs to windows in the previous block.
    blocks = F.sequence(
        F.floor((pane - max_offset) / block_size), F.floor(pane / block_size)
    )
    # This stage is compute-heavy for its data size, so don't let Spark coalesce partitions by size.
    num_partitions = int(panes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Fill gaps, because windows can also start in the empty panes just before a non-empty one.
    gap_filled_df = (
        _merge_panes(panes_df, aggs)
        .withColumn("block", F.explode(blocks))
        .repartition(num_partitions, "block", *VOLUME_KEY)
        .withColumn(
            "gap", F.least(pane - F.lag(pane).over(window_spec), F.lit(max_offset + 1))
        )
        .withColumn("back", F.explode(F.sequence(F.lit(0), gap - 1)))
        .withColumns(
            {
                "pane": pane - offset,
                **{name: F.when(offset == 0, F.col(name)) for name in aggs},
            }
        )
    )
    window_aggs = {
        name: agg.over(window_spec.rangeBetween(0, max_offset))
        for name, agg in aggs.items()
    }
    return gap_filled_df.withColumns(window_aggs).where(
        F.floor(pane / block_size) == F.col("block")
    )
