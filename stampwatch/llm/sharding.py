"""K-d tree partitioning of documents into size-balanced shards that each cover a metadata range.

Only built-in Spark functions run on the executors. The tree is built on a narrow catalog of the
documents, and one row per node is collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from stampwatch.frames import create_local_df
from stampwatch.llm.tasks import temp_column_name
from stampwatch.operators.joins import lookup_join, sparse_salted_join
from stampwatch.state.folders import materialize, scratch_space

# A row's position along a dimension is a sort key packed into a long: cell, group hash, row hash.
CELL_BITS, GROUP_BITS, MEMBER_BITS = 16, 26, 20

# Each pass narrows a median to one histogram bin, until that bin holds a single position or at
# most `MEDIAN_TOLERANCE` of a shard's bytes.
HISTOGRAM_BINS = 256
MEDIAN_TOLERANCE = 0.0005

# Every pass recomputes all splits since the last checkpoint, so limit the levels between them.
LEVELS_PER_CHECKPOINT = 4

# A group may be split if it is larger than both this fraction of a shard and the largest row.
MAX_UNSPLIT_GROUP_FRACTION = 0.05

# Slots are numbered in blocks: minimum blocks per shard, and approximate maximum rows per block.
MIN_SLOT_BLOCKS, SLOT_BLOCK_ROWS = 64, 100_000


@dataclass(frozen=True)
class _MedianSearch:
    """Search state for a node whose median is `weight` bytes into positions `low` to `high`."""

    node: int
    dimension: int
    low: int
    high: int
    weight: int


def assign_shards(
    catalog: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    group: str = "doc_id",
) -> DataFrame:
    """Add `shard` and `slot`, both consecutive from 0, to rows with `doc_id`, `size` and metadata.

    Pass either `target_bytes` per shard or the number of `shards`. A node covering k shards is
    split along its widest dimension at the floor(k / 2) / k quantile of its bytes, which is the
    weighted median for even k. Numeric dimensions are min-max scaled; other types are hashed, so
    equal values are co-located. Nulls and NaN sort first.

    Ties at a median are broken by hash, so a skewed value simply spans more shards. Rows in the
    same `group` share a position, and therefore a shard, unless the group exceeds
    `MAX_UNSPLIT_GROUP_FRACTION` of a shard and a median falls inside it. A size that is null or
    below 1 counts as 1. Duplicate rows get distinct slots. With fewer groups than shards, some
    shard numbers are unused.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    if not dimensions:
        raise ValueError("give at least one dimension")
    value_cols = [
        _dimension_value(catalog, name).alias(f"value{i}")
        for i, name in enumerate(dimensions)
    ]
    with scratch_space(catalog.sparkSession) as persist:
        df = persist(
            catalog.select(
                F.struct("*").alias("row"),
                F.greatest(F.col("size").cast("long"), F.lit(1)).alias("weight"),
                F.xxhash64(group).alias("group"),
                F.xxhash64("doc_id", "size", group).alias("member"),
                *value_cols,
            )
        )
        bound_aggs = [
            agg_fn(f"value{i}")
            for i in range(len(dimensions))
            for agg_fn in (F.min, F.max)
        ]
        num_rows, total_bytes, max_row_bytes, *bounds = df.agg(
            F.count("*"), F.sum("weight"), F.max("weight"), *bound_aggs
        ).first()
        shards = shards or math.ceil((total_bytes or 1) / target_bytes)
        shard_bytes = (total_bytes or 0) / shards
        cells = [
            _quantize(F.col(f"value{i}"), *bounds[2 * i : 2 * i + 2])
            for i in range(len(dimensions))
        ]
        df = df.select(
            "row", "weight", "group", "member", F.array(cells).alias("cells")
        )
        max_unsplit_bytes = max(
            MAX_UNSPLIT_GROUP_FRACTION * shard_bytes, max_row_bytes or 0
        )
        positioned = materialize(
            _add_positions(
                df, persist(_aggregate_group_cells(df, len(cells))), max_unsplit_bytes
            )
        )
    leaves = _build_kd_tree(
        positioned, shards, len(dimensions), MEDIAN_TOLERANCE * shard_bytes
    )
    return _assign_slots(
        leaves, max(MIN_SLOT_BLOCKS, num_rows // (shards * SLOT_BLOCK_ROWS))
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the documents to a new directory, partitioned by shard and sorted by slot.

    `assignments` is the output of `assign_shards`. Rows with a duplicate or null ID all get the
    lowest (shard, slot) assigned to that ID.
    """
    key_col = temp_column_name()
    assignment_col = temp_column_name()
    first_assignments = assignments.groupBy(F.struct("doc_id").alias(key_col)).agg(
        F.min(F.struct("shard", "slot")).alias(assignment_col)
    )
    assigned = docs.withColumn(key_col, F.struct("doc_id")).join(
        first_assignments, key_col
    )
    assigned = assigned.withColumns(
        {name: F.col(assignment_col)[name] for name in ("shard", "slot")}
    )
    partitioned = assigned.drop(key_col, assignment_col).repartitionByRange(
        "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _dimension_value(catalog: DataFrame, col_name: str) -> Column:
    if not isinstance(catalog.select(col_name).schema[0].dataType, NumericType):
        return F.when(F.col(col_name).isNotNull(), F.hash(col_name).cast("double"))
    value = F.col(col_name).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _quantize(value: Column, low: float | None, high: float | None) -> Column:
    if low == high:
        return F.lit(0).cast("long")
    scaled = (value / 2 - low / 2) / (high / 2 - low / 2)
    return F.coalesce(F.floor(scaled * ((1 << CELL_BITS) - 1)), F.lit(0))


def _aggregate_group_cells(df: DataFrame, num_dims: int) -> DataFrame:
    """Return the total bytes and per-dimension minimum cell of each group with multiple rows."""
    min_cells = F.array([F.min(F.col("cells")[i]) for i in range(num_dims)])
    groups = df.groupBy("group").agg(
        min_cells.alias("corner"),
        F.sum("weight").alias("bytes"),
        F.count("*").alias("members"),
    )
    return groups.where("members > 1").drop("members")


def _add_positions(
    df: DataFrame, groups: DataFrame, max_unsplit_bytes: float
) -> DataFrame:
    """Add each row's `positions` along every dimension and assign it to the root `node`."""
    df = lookup_join(
        df, groups, ["group"], "member", "left", otherwise=sparse_salted_join
    )
    member_hash = F.when(
        F.col("bytes") > max_unsplit_bytes,
        F.shiftrightunsigned("member", 64 - MEMBER_BITS),
    )
    group_hash = F.shiftrightunsigned("group", 64 - GROUP_BITS)
    tiebreaker = F.shiftleft(group_hash, MEMBER_BITS) + member_hash.otherwise(0)
    positions = F.transform(
        F.coalesce("corner", "cells"),
        lambda cell: F.shiftleft(cell, GROUP_BITS + MEMBER_BITS) + tiebreaker,
    )
    root = F.lit(0).cast("long").alias("node")
    return df.select("row", "weight", "member", positions.alias("positions"), root)


def _build_kd_tree(
    df: DataFrame, shards: int, num_dims: int, tolerance: float
) -> DataFrame:
    """Build the tree and set `node` to each row's leaf. A node's ID is its first shard number.

    All nodes at the same level are split in the same passes.
    """
    shards_by_node, depth = {0: shards}, 0
    while shards_by_node := {
        node: num_shards
        for node, num_shards in shards_by_node.items()
        if num_shards > 1
    }:
        if depth and depth % LEVELS_PER_CHECKPOINT == 0:
            df = materialize(df)
        depth += 1
        searches = _choose_split_dimensions(df, shards_by_node, num_dims)
        split_points = _compute_weighted_medians(df, searches, tolerance)
        splits = [
            (
                search.node,
                search.dimension,
                split_points[search.node],
                search.node + shards_by_node[search.node] // 2,
            )
            for search in searches
        ]
        df = _join_node_values(
            df, splits, ["node", "dimension", "cut", "upper"], "left"
        )
        child_node = F.when(
            _split_dimension_position() > F.col("cut"), F.col("upper")
        ).otherwise(F.col("node"))
        df = df.withColumn("node", child_node).drop("dimension", "cut", "upper")
        shards_by_node = {
            child: num_shards
            for node, _, _, upper in splits
            for child, num_shards in [
                (node, upper - node),
                (upper, node + shards_by_node[node] - upper),
            ]
        }
    return df


def _choose_split_dimensions(
    df: DataFrame, shards_by_node: dict[int, int], num_dims: int
) -> list[_MedianSearch]:
    """Return a median search per non-empty node, along the dimension spanning the most cells."""
    bound_aggs = [
        agg_fn(F.col("positions")[i])
        for i in range(num_dims)
        for agg_fn in (F.min, F.max)
    ]
    tiebreaker_bits = GROUP_BITS + MEMBER_BITS
    searches = []
    for node, weight, *bounds in (
        df.groupBy("node").agg(F.sum("weight"), *bound_aggs).collect()
    ):
        if node in shards_by_node:
            ranges = list(zip(bounds[::2], bounds[1::2], strict=True))
            widths = [
                (high >> tiebreaker_bits) - (low >> tiebreaker_bits)
                for low, high in ranges
            ]
            widest_dim = widths.index(max(widths))
            lower_weight = weight * (shards_by_node[node] // 2) // shards_by_node[node]
            searches.append(
                _MedianSearch(node, widest_dim, *ranges[widest_dim], lower_weight)
            )
    return searches


def _compute_weighted_medians(
    df: DataFrame, searches: list[_MedianSearch], tolerance: float
) -> dict[int, int]:
    """Find the last position in each node's lower child, using histograms aggregated map-side."""
    split_points = {}
    field_names = [field.name for field in fields(_MedianSearch)]
    bin_index = F.expr(
        f"(position - low) div ((high - low) div {HISTOGRAM_BINS} + 1)"
    ).alias("range")
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("range")
    ) - F.col("bytes")
    projected = df.select("node", "positions", F.col("weight").alias("bytes"))
    bound_aggs = F.min("position").alias("low"), F.max("position").alias("high")
    while searches:
        median_bins = (
            _join_node_values(
                projected,
                [astuple(search) for search in searches],
                field_names,
                "inner",
            )
            .withColumn("position", _split_dimension_position())
            .where("position BETWEEN low AND high")
            .groupBy("node", "dimension", "weight", bin_index)
            .agg(*bound_aggs, F.sum("bytes").alias("bytes"))
            .withColumn("weight", F.col("weight") - preceding_bytes)
            .where("weight >= 0 AND weight < bytes")
        )
        searches = []
        for *field_values, bin_bytes in median_bins.select(
            *field_names, "bytes"
        ).collect():
            search = _MedianSearch(*field_values)
            if search.low == search.high or bin_bytes <= tolerance:
                split_points[search.node] = (
                    search.high if 2 * search.weight >= bin_bytes else search.low - 1
                )
            else:
                searches.append(search)
    return split_points


def _split_dimension_position() -> Column:
    return F.col("positions")[F.col("dimension").cast("int")]


def _join_node_values(
    df: DataFrame, values: list[tuple], col_names: list[str], how: str
) -> DataFrame:
    schema = StructType.fromDDL(", ".join(f"{name} long" for name in col_names))
    nodes = create_local_df(df.sparkSession, values, schema)
    return lookup_join(df, nodes, ["node"], "positions", how, size=len(values))


def _assign_slots(leaves: DataFrame, num_blocks: int) -> DataFrame:
    """Assign slot numbers block by block, so that no task sorts an entire shard."""
    df = leaves.select(
        "row", "node", "member", F.pmod("member", F.lit(num_blocks)).alias("block")
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("node").orderBy("block")
    ) - F.col("count")
    block_counts = df.groupBy("node", "block").count()
    offsets = materialize(
        block_counts.select("node", "block", block_offset.alias("before"))
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy("node", "block").orderBy("member")) - 1
    )
    shard_col = temp_column_name()
    slot_col = temp_column_name()
    numbered = lookup_join(df, offsets, ["node", "block"], "member").select(
        "row.*",
        F.col("node").cast("int").alias(shard_col),
        (F.col("before") + index_in_block).alias(slot_col),
    )
    return numbered.drop("shard", "slot").withColumnsRenamed(
        {shard_col: "shard", slot_col: "slot"}
    )
