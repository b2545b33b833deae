import re
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stampwatch.llm import queries
from stampwatch.llm.pigeonring import (
    Ring,
    build_buckets,
    select_cheapest_buckets,
    find_spanning_edges,
)
from stampwatch.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from stampwatch.operators import joins
from stampwatch.state.folders import scratch_space
from tests.llm.support import EDGE_CASE_ROWS, column, documents
from tests.support import create_df, collect_sorted_tuples


def fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    shingles = [" ".join(words[start : start + 4]).encode() for start in starts]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for a, b in edges:
        if component_ids[a] != component_ids[b]:
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                low if component == high else component for component in component_ids
            ]
    return component_ids


def find_pairs_within_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


@pytest.mark.parametrize(
    ("segments", "distance"), [(1, 0), (4, 3), (5, 4), (6, 4), (7, 4), (9, 4)]
)
def test_chain_filter_has_no_false_negatives(segments, distance):
    ring = Ring(segments, distance)
    chains = list(zip(ring.layouts(), ring.chain_masks().T.tolist(), strict=True))
    for flipped_segments in combinations_with_replacement(range(segments), distance):
        diff_bits = sum(
            1 << (64 * segment // segments + n)
            for n, segment in enumerate(flipped_segments)
        )
        assert any(
            not diff_bits & key_mask
            and all(
                (diff_bits & m).bit_count() <= ring.budget(n)
                for n, m in enumerate(masks)
            )
            for (_, key_mask), masks in chains
        )


def test_bucket_key_width_grows_with_corpus_size():
    assert [
        Ring.worth_trying(n, 4)[0].segments for n in (0, 10**6, 10**9, 10**12)
    ] == [5, 5, 7, 9]


def test_bucket_key_width_grows_when_buckets_are_skewed(spark):
    df = spark.range(90_000).selectExpr(
        "xxhash64(id) | if(id % 3 = 0, 8191, 0) AS fingerprint"
    )
    with scratch_space(spark) as materialize:
        buckets = select_cheapest_buckets(df, 4, materialize)
        assert buckets.ring.segments == 7 and buckets.hot.isEmpty()


@pytest.mark.parametrize(("segments", "block_size"), [(5, 1024), (5, 16), (7, 50)])
def test_spanning_edges_give_same_components_as_brute_force(
    spark, segments, block_size
):
    rng, values = Random(0), {0, 2**64 - 1, 2**63}
    for cluster_size, bits, num_flips in [
        (400, range(0, 64, 5), 6),
        *[(6, range(64), 3)] * 80,
    ]:
        centre = rng.getrandbits(64)
        values |= {
            centre ^ sum(1 << b for b in rng.sample(bits, num_flips))
            for _ in range(cluster_size)
        }
        values.add(centre ^ 3)
    signed_values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    df = create_df(session, "fingerprint long", zip(signed_values))
    ring = Ring(segments, 4)
    with scratch_space(session) as materialize:
        edges = collect_sorted_tuples(
            find_spanning_edges(
                build_buckets(df, len(signed_values), ring, materialize, block_size)
            )
        )
    actual = find_connected_components(
        len(signed_values), [map(signed_values.index, edge) for edge in edges]
    )
    assert actual == find_connected_components(
        len(signed_values), find_pairs_within_distance(sorted(values), 4)
    )


def test_sample_duplicate_groups_match_brute_force(sample):
    table = sample.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").to_pydict()
    fingerprints = [fingerprint(text) for text in table["text"]]
    components = find_connected_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, 4)
    )
    assert len(set(components)) < len(set(fingerprints)) < len(fingerprints)
    assert sample.run(queries.duplicate_groups).sort_by("doc_id").to_pydict() == {
        "doc_id": table["doc_id"],
        "fingerprint": [f"{value:016x}" for value in fingerprints],
        "component_id": [table["doc_id"][root] for root in components],
    }


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        "a b c d",
        "A\tb\n\nc d e",
        "a " * 70_000,
    ]
    docs = (
        documents(spark, texts).coalesce(2).withColumn("value", simhash(spark, "text"))
    )
    assert [value % 2**64 for value in column(docs, "value")] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_deduplicates_edge_case_rows_to_one_per_group(
    odd_docs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        odd_docs.where("nvl(doc_id, 0) NOT IN (2, 3, 6)").distinct()
    )


def test_handles_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
