"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.operators.joins import lookup_join, sparse_salted_join
from stampwatch.state.folders import PersistFn


def connected_components(edges: DataFrame, persist: PersistFn) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, identified by a member node.

    Each iteration maps every node to the one with the minimum hash among itself and its neighbours.
    The hash is reseeded each time, so even a long chain takes a logarithmic number of iterations.
    `persist` materialises each iteration's results.
    """
    mappings = []
    for iteration in count():
        hashed_nodes = [
            F.struct(F.xxhash64(F.lit(iteration), col), F.col(col).alias("node"))
            for col in "ab"
        ]
        endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
        mapping = persist(
            endpoints.groupBy("node").agg(
                F.min(F.least(*hashed_nodes))["node"].alias("component")
            )
        )
        node_count = mapping.count()
        mappings.append((mapping, node_count))
        contracted = _relabel_merged_nodes(
            _relabel_merged_nodes(edges, "a", mapping, node_count),
            "b",
            mapping,
            node_count,
        ).where("a != b")
        edges = persist(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        if edges.isEmpty():
            break
    # Compose the mappings in reverse, so each join is only as large as that iteration's mapping.
    components, lookup_size = mappings.pop()
    for mapping, node_count in reversed(mappings):
        components = persist(
            _relabel_merged_nodes(mapping, "component", components, lookup_size)
        )
        lookup_size = node_count
    return components


def _relabel_merged_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, mapping_size: int
) -> DataFrame:
    """Replace each node in `node_col` with the node it was merged into, if any."""
    lookup = mapping.toDF(node_col, "_into")
    row_struct = F.struct(*df.columns)
    joined = lookup_join(
        df, lookup, [node_col], row_struct, "left", mapping_size, sparse_salted_join
    )
    return joined.withColumn(node_col, F.coalesce("_into", node_col)).select(
        *df.columns
    )
