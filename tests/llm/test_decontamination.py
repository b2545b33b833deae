import re

import numpy as np
import pytest

from stampwatch.llm import queries
from stampwatch.llm.bm25 import BlockMaxIndex
from stampwatch.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.support import EDGE_CASE_ROWS, column, documents, generate_text
from tests.support import index_by_key, create_df, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, question string, answer string"

# Synthetic benchmark items.
QUESTION = generate_text("question", 30)
ANSWER = generate_text("answer", 8)
ESSAY = generate_text("essay", 700)
BENCHMARK_ROWS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, ESSAY, None),
    (3, None, None),
    (4, "th er", "on"),
    (5, "Which number follows forty-one?", "42"),
    *[(n, generate_text(n, 25), generate_text(-n, 5)) for n in range(10, 60)],
]


@pytest.mark.parametrize("block", [1, 3, 32])
@pytest.mark.parametrize("threshold", [0.1, 1.0, 2.5, 99])
def test_block_max_search_matches_brute_force_scoring(block, threshold):
    rng = np.random.default_rng(block)
    term_probs = 1 / np.arange(1, 61)
    weights = rng.random((300, 60)) ** 2 * (rng.random((300, 60)) < term_probs)
    query_matrix = rng.random((80, 60)) < 3 * term_probs
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex.build(
        terms.astype(np.uint64), entries, weights[entries, terms], block
    )
    query_ids, query_terms = np.nonzero(query_matrix & weights.any(axis=0))
    hits = index.search(
        query_ids, index.term_numbers(query_terms.astype(np.uint64)), threshold
    )
    expected_scores = query_matrix @ weights.T
    assert (
        sorted([query, entry] for query, entry, _ in hits)
        == np.argwhere(expected_scores >= threshold).tolist()
    )
    assert all(
        score == pytest.approx(expected_scores[query, entry])
        for query, entry, score in hits
    )


def test_flags_only_documents_containing_a_benchmark_item(sample):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = [
        normalize(text) for text in sample.sql("FROM benchmark")["text"].to_pylist()
    ]
    results = index_by_key(sample.run(queries.contamination), "doc_id")
    for doc_id, row in index_by_key(sample.sql("FROM documents"), "doc_id").items():
        text = normalize(row["text"])
        assert results[doc_id]["contaminated"] == any(item in text for item in items)
    assert any(row["contaminated"] for row in results.values())


def test_leak_requires_question_and_answer_regardless_of_index_sharding(spark):
    edited_words = [
        word if i % 10 != 5 else "other" for i, word in enumerate(QUESTION.split())
    ]
    cases = {
        f"{generate_text(1, 100)} {QUESTION}\nAnswer: {ANSWER} {generate_text(2, 100)}": [
            1
        ],
        f"{QUESTION} {ANSWER}".upper().replace(" ", " -- "): [1],
        f"{' '.join(edited_words)} {ANSWER}": [1],
        f"{generate_text(3, 50_000)} {ESSAY} {QUESTION} {ANSWER}": [1, 2],
        "which number follows forty one: 42!": [5],
        "which number follows forty one: 43!": [],
        f"{QUESTION} {generate_text(4, 500)} {ANSWER}": [],
        " ".join(sorted(f"{QUESTION} {ANSWER}".split())): [],
        ESSAY[: len(ESSAY) // 4]: [],
        "th er on": [],
    }
    docs_df = documents(spark, list(cases)).coalesce(2)
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ROWS)
    unsharded_leaks = column(find_leaks(docs_df, benchmark_df), "leaks")
    assert [[leak.item_id for leak in leaks] for leaks in unsharded_leaks] == list(
        cases.values()
    )
    assert (
        column(find_leaks(docs_df, benchmark_df, max_index_chars=5000), "leaks")
        == unsharded_leaks
    )


def test_finds_benchmark_item_at_every_offset(spark):
    texts = [
        f"{generate_text(n, n)} {QUESTION} {ANSWER} {generate_text(n, 70)}"
        for n in range(100, 240)
    ]
    leaks_df = find_leaks(
        documents(spark, texts).coalesce(1),
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ROWS),
    )
    assert {tuple(map(tuple, leaks)) for leaks in column(leaks_df, "leaks")} == {
        ((1, 1, 1, 1),)
    }


def test_handles_edge_case_rows_and_empty_inputs(spark, odd_docs, no_docs):
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [(None, generate_text("twin"), None)]
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        odd_docs.where("doc_id IS NULL OR doc_id NOT IN (5, 6)")
    )
    assert drop_contaminated(odd_docs, benchmark_df.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_leaks(no_docs, benchmark_df).collect() == []
