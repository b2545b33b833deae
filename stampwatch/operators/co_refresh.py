"""Find tables refreshed by the same upstream load, based on their shared source timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.functions.times import DAY, period_index
from stampwatch.operators.components import connected_components
from stampwatch.operators.joins import lookup_join, salted_join
from stampwatch.state.folders import PersistFn, materialize, scratch_space

# Timestamps with equal frequency are ordered by hash bucket rather than individually.
_SALT_BUCKETS = 16


def co_refresh_groups(heartbeats: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return each table with its link count and co-refresh group.

    Two tables are linked if the Jaccard similarity of their sets of `max_source_ts` values is at
    least `min_similarity`. A group is a connected component, identified by its minimum table name.

    Tables with identical timestamp sets (`twins`) are linked by definition, so they are
    deduplicated to one representative (`leader`) before the comparison.
    """
    with scratch_space(heartbeats.sparkSession) as persist:
        timestamps = persist(
            heartbeats.selectExpr("target_table", "max_source_ts AS stamp").distinct()
        )
        tables = persist(_group_identical_timestamp_sets(timestamps))
        representatives = tables.where("target_table = leader").drop("leader")
        deduped_timestamps = lookup_join(
            timestamps.dropna(), representatives, ["target_table"], spread_by="stamp"
        )
        bitmaps = persist(_build_timestamp_bitmaps(deduped_timestamps, min_similarity))
        return materialize(
            _assign_groups(
                tables, persist(_find_linked_pairs(bitmaps, min_similarity)), persist
            )
        )


def _group_identical_timestamp_sets(timestamps: DataFrame) -> DataFrame:
    fingerprint_cols = ["stamp_count", "high", "low"]
    has_timestamp = F.isnotnull("stamp")
    tables = timestamps.groupBy("target_table").agg(
        F.count("stamp").alias("stamp_count"),
        F.bit_xor(F.when(has_timestamp, F.xxhash64(F.lit(1), "stamp"))).alias("high"),
        F.bit_xor(F.when(has_timestamp, F.xxhash64(F.lit(2), "stamp"))).alias("low"),
    )
    fingerprint_groups = tables.groupBy(*fingerprint_cols).agg(
        F.min("target_table").alias("leader"), F.count("*").alias("twins")
    )
    # Tables without timestamps have null fingerprints, which never match in the join.
    return tables.join(fingerprint_groups, fingerprint_cols, "left").selectExpr(
        "target_table",
        "stamp_count",
        "coalesce(leader, target_table) AS leader",
        "coalesce(twins, 1) AS twins",
    )


def _build_timestamp_bitmaps(timestamps: DataFrame, min_similarity: float) -> DataFrame:
    """Encode each table's shared timestamps as 64-bit bitmap words: `all`, and the `rare` prefix.

    With timestamps sorted by ascending frequency, two linked tables must share one within the first
    1 - `min_similarity` of both sets (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). So
    a timestamp common to nearly all tables, such as that of a full rebuild, need not generate any
    candidate pairs.
    """
    frequencies = timestamps.groupBy("stamp").agg(
        F.count("*").alias("holders"), F.min("target_table").alias("first_holder")
    )
    # Timestamps with the same `first_holder` tend to occur in the same tables, so grouping them
    # keeps the bitmaps dense.
    partition_cols = ["first_holder", period_index("stamp", DAY).alias("day")]
    position = F.row_number().over(Window.partitionBy(*partition_cols).orderBy("stamp"))
    bit_lookup = frequencies.withColumn("place", position).select(
        "stamp",
        "holders",
        F.pmod(F.xxhash64("stamp"), F.lit(_SALT_BUCKETS)).alias("slot"),
        F.struct(*partition_cols, F.expr("place DIV 64").alias("number")).alias("word"),
        F.expr("shiftleft(1L, place % 64)").alias("bit"),
    )
    encoded = timestamps.join(bit_lookup, "stamp").withColumn(
        "commonness", F.struct("holders", "slot")
    )

    frequency_window = Window.partitionBy("target_table").orderBy("commonness")
    prefixes = (
        encoded.groupBy("target_table", "stamp_count", "commonness")
        .count()
        .withColumn("rarer", F.sum("count").over(frequency_window) - F.col("count"))
        .where(
            F.col("stamp_count") - F.col("rarer")
            >= min_similarity * F.col("stamp_count")
        )
        .groupBy("target_table")
        .agg(F.max("commonness").alias("prefix_end"))
    )
    return (
        salted_join(
            encoded.where("holders > 1"), prefixes, ["target_table"], spread_by="stamp"
        )
        .groupBy("word", "target_table", "stamp_count", "twins")
        .agg(
            F.bit_or("bit").alias("all"),
            F.expr("bit_or(if(commonness <= prefix_end, bit, 0))").alias("rare"),
        )
    )


def find_candidate_pairs(bitmaps: DataFrame) -> DataFrame:
    """Return table pairs `a` < `b`, once per bitmap word in which their prefixes overlap.

    Tables from the same load share all their words, so the self-join is salted to avoid skew.
    """
    left, right = (
        _alias_join_side(bitmaps.where("rare != 0"), alias) for alias in "ab"
    )
    return salted_join(left, right, ["word"], spread_by="a").where(
        "a < b AND (a_rare & b_rare) != 0"
    )


def _alias_join_side(bitmaps: DataFrame, alias: str) -> DataFrame:
    prefixed_cols = [
        F.col(c).alias(f"{alias}_{c}") for c in ("stamp_count", "twins", "all", "rare")
    ]
    return bitmaps.select("word", F.col("target_table").alias(alias), *prefixed_cols)


def _find_linked_pairs(bitmaps: DataFrame, min_similarity: float) -> DataFrame:
    """Return linked pairs `a` < `b`, comparing only the candidates that pass the prefix filter."""
    left = _alias_join_side(bitmaps, "a")
    right = _alias_join_side(bitmaps, "b")
    pair_cols = ["a", "b", "a_stamp_count", "b_stamp_count", "a_twins", "b_twins"]
    set_sizes = F.col("a_stamp_count"), F.col("b_stamp_count")
    candidates = (
        find_candidate_pairs(bitmaps)
        .where(F.least(*set_sizes) >= min_similarity * F.greatest(*set_sizes))
        .select(*pair_cols)
        .distinct()
    )
    intersection_size = F.col("shared")
    return (
        candidates.join(left.select("a", "word", "a_all"), "a")
        .join(right.select("b", "word", "b_all"), ["b", "word"])
        .groupBy(*pair_cols)
        .agg(F.expr("sum(bit_count(a_all & b_all))").alias("shared"))
        .where(
            intersection_size
            >= min_similarity * (set_sizes[0] + set_sizes[1] - intersection_size)
        )
    )


def _assign_groups(
    tables: DataFrame, links: DataFrame, persist: PersistFn
) -> DataFrame:
    endpoints = F.expr(
        "inline(array((a AS leader, b_twins AS n), (b AS leader, a_twins AS n)))"
    )
    link_counts = (
        links.select(endpoints).groupBy("leader").agg(F.sum("n").alias("linked"))
    )
    components = connected_components(links.select("a", "b"), persist).toDF(
        "leader", "component"
    )
    members = (
        tables.join(link_counts.join(components, "leader"), "leader", "left")
        .withColumn("link_count", F.expr("twins - 1 + coalesce(linked, 0)"))
        .withColumn("component", F.coalesce("component", "leader"))
    )
    groups = members.groupBy("component").agg(
        F.min("target_table").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(groups, "component").select(
        "target_table", "stamp_count", "link_count", "group_id", "group_size"
    )
