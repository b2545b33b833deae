"""Near-duplicate document detection using SimHash fingerprints of word shingles.

See Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from stampwatch.functions import ColumnOrName
from stampwatch.llm.pigeonring import (
    FINGERPRINT_BITS,
    select_cheapest_buckets,
    find_spanning_edges,
)
from stampwatch.llm.tasks import make_text_udf, temp_column_name
from stampwatch.operators.components import connected_components
from stampwatch.operators.joins import lookup_join, sparse_salted_join
from stampwatch.state.folders import materialize, scratch_space

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15


def simhash(spark: SparkSession, text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    forms a single shingle. A bit is set if it is set in more than half of the shingles' XXH64
    hashes, counting duplicates, so a text that is null or has no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(spark, _fingerprints, "long", shingle_words)(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the lowest ID in the connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`. Texts without words share fingerprint zero and are matched like any other. Rows
    with a null ID are matched too, and `component_id` is null only if all IDs in the group are.
    """
    groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    return groups.select(
        "row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-ID row of each group from `find_near_duplicate_groups`, with all its columns.

    Null IDs sort last, ties are broken by text hash, and exact duplicates are reduced to one row.
    """
    key_col = temp_column_name()
    is_canonical_col = temp_column_name()
    groups = _group_by_fingerprint(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(
        F.col("row").alias(key_col), F.expr("row = first").alias(is_canonical_col)
    ).count()
    duplicate_keys = materialize(
        key_counts.where(~F.col(is_canonical_col) | (F.col("count") > 1))
    )
    keyed = docs.withColumn(key_col, _row_identity())
    deduplicated = lookup_join(
        keyed,
        duplicate_keys.select(key_col),
        [key_col],
        key_col,
        "left_anti",
        otherwise=_shuffle_join,
    )
    canonical_keys = duplicate_keys.where(is_canonical_col).select(key_col)
    if not canonical_keys.isEmpty():
        canonical_copies = lookup_join(
            keyed,
            canonical_keys,
            [key_col],
            key_col,
            "left_semi",
            otherwise=_shuffle_join,
        )
        deduplicated = deduplicated.union(canonical_copies.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def _row_identity() -> Column:
    """Return a sortable row key; the smallest key in a group identifies its canonical row."""
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _shuffle_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], _: str, how: str
) -> DataFrame:
    """Run a plain join on the row key, which needs no salting."""
    return rows.join(lookup, on, how)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each `row` key with its `fingerprint` and its group's canonical row key, `first`.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search, and
    only those in groups with multiple rows are joined back.
    """
    fingerprint = simhash(docs.sparkSession, "text", shingle_words)
    rows = materialize(
        docs.select(_row_identity().alias("row"), fingerprint.alias("fingerprint"))
    )
    with scratch_space(docs.sparkSession) as persist:
        unique_fingerprints = persist(
            rows.groupBy("fingerprint").agg(
                F.min("row").alias("first"), F.count("*").alias("rows")
            )
        )
        edges = persist(
            find_spanning_edges(
                select_cheapest_buckets(unique_fingerprints, max_distance, persist)
            )
        )
        components = connected_components(edges, persist).withColumnRenamed(
            "node", "fingerprint"
        )
        members = persist(
            unique_fingerprints.join(components, "fingerprint", "left")
            .where("component IS NOT NULL OR rows > 1")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        canonical_keys = persist(
            members.groupBy("component").agg(F.min("first").alias("first"))
        )
        labeled_members = _left_join_lookup(
            members.drop("first"), canonical_keys, "component", "fingerprint"
        )
        canonical_lookup = materialize(labeled_members.select("fingerprint", "first"))
    joined = _left_join_lookup(rows, canonical_lookup, "fingerprint", "row")
    return joined.withColumn("first", F.coalesce("first", "row"))


def _left_join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str, salt_col: str
) -> DataFrame:
    return lookup_join(
        rows, lookup, [on], salt_col, "left", otherwise=sparse_salted_join
    )


def _fingerprints(shingle_words: int, texts: list[str]) -> pa.Array:
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    shingle_counts = np.zeros((len(texts), 1), np.int64)
    for text_idx, text in enumerate(texts):
        words = text.encode().lower().split()
        shingle_size = min(shingle_words, len(words))
        shingle_counts[text_idx] = num_shingles = (
            len(words) - shingle_size + 1 if words else 0
        )
        for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
            shifted_words = (
                words[start + i : start + i + SHINGLE_BATCH_SIZE]
                for i in range(shingle_size)
            )
            shingles = map(b" ".join, zip(*shifted_words, strict=False))
            digests = np.frombuffer(
                b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8
            )
            bit_counts[text_idx] += (
                np.unpackbits(digests)
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts).view(">i8").astype(np.int64)
    )
