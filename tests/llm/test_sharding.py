import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stampwatch.llm import queries
from stampwatch.llm.sharding import LEVELS_PER_CHECKPOINT, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import index_by_key, get_query_plan, collect_sorted_tuples


def assert_contiguous_positions(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shards_are_balanced_by_size_and_colocate_duplicates(sample):
    texts = index_by_key(sample.sql("SELECT doc_id, text FROM documents"), "doc_id")
    assignments = index_by_key(sample.run(queries.shards), "doc_id")
    assert assignments.keys() == texts.keys()
    shard_sizes = [0] * queries.NUM_SHARDS
    shards_by_text = defaultdict(set)
    for key, row in assignments.items():
        text_bytes = texts[key]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row["shard"]] += row["size"]
        shards_by_text[text_bytes].add(row["shard"])
    assert max(shard_sizes) - min(shard_sizes) <= max(
        row["size"] for row in assignments.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_contiguous_positions(
        (row["shard"], row["slot"]) for row in assignments.values()
    )


def test_splits_along_widest_dimension(spark):
    grid = spark.range(64).selectExpr(
        "id AS doc_id", "id % 8 AS x", "id DIV 8 AS y", "10 AS size"
    )
    assignments = assign_shards(grid, ["x", "y"], target_bytes=160)
    shard_bounds = assignments.groupBy("shard").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    )
    assert collect_sorted_tuples(shard_bounds) == [
        (0, 0, 3, 0, 3),
        (1, 0, 3, 4, 7),
        (2, 4, 7, 0, 3),
        (3, 4, 7, 4, 7),
    ]


def test_deep_tree_has_balanced_shards_and_bounded_query_plan(spark):
    df = spark.range(170).selectExpr("id AS doc_id", "id AS x", "10 AS size")
    assignments = assign_shards(df, ["x"], target_bytes=100)
    assert get_query_plan(assignments).count("Join") <= LEVELS_PER_CHECKPOINT + 1
    assert collect_sorted_tuples(assignments, "x", "shard") == [
        (x, x // 10) for x in range(170)
    ]


def test_splits_skewed_source_and_oversized_group_by_size(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 = 0, string(id), 'hot') AS source",
        "if(id % 2 = 0, id, -1) AS text_hash",
        "1 + id % 7 * 100 AS size",
    )
    assignments = assign_shards(df, ["source"], shards=5, group="text_hash")
    shard_sizes = [
        size
        for _, size in collect_sorted_tuples(assignments.groupBy("shard").sum("size"))
    ]
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 5] * 5, rel=0.002)
    assert_contiguous_positions(collect_sorted_tuples(assignments, "shard", "slot"))


def test_edge_case_rows_round_trip_through_written_shards(spark, odd_docs, tmp_path):
    catalog = odd_docs.withColumn("size", F.octet_length("text")).drop("text")
    catalog = catalog.withColumn(
        "ratio", F.expr("if(doc_id = 2, double('nan'), n_chars)")
    )
    assignments = assign_shards(catalog, ["lang", "ratio", "node"], shards=3)
    assert set(assignments.columns) == set(
        catalog.columns
    ) and assignments.count() == len(EDGE_CASE_ROWS)
    assert_contiguous_positions(collect_sorted_tuples(assignments, "shard", "slot"))
    write_shards(odd_docs, assignments, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written_df, "doc_id", "text", "row"
    ) == collect_sorted_tuples(odd_docs, "doc_id", "text", "row")


def test_handles_empty_input_and_rejects_invalid_arguments(no_docs):
    catalog = no_docs.withColumnRenamed("n_chars", "size")
    assert assign_shards(catalog, ["lang"], shards=4).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(catalog, ["lang"])
