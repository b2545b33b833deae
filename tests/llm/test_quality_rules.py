import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stampwatch.llm import queries, queries_sql
from stampwatch.llm.quality_rules import apply_quality_rules
from stampwatch.llm.robust_covariance import chi_square_quantile, fit_mcd
from stampwatch.llm.text_statistics import text_statistics
from stampwatch.session import parallel_map
from stampwatch.state.folders import scratch_space
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    column,
    documents,
    generate_text,
)
from tests.support import (
    assert_tables_equal,
    index_by_key,
    create_df,
    collect_sorted_tuples,
)


def compute_expected_stats(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": len("".join(words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_capitals": sum(map(str.isupper, text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for i in range(5)
            }
        ),
    }


def test_text_statistics_match_reference(spark):
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "a\n",
        "B ",
        "B\r\n",
        "#𝄞\u00a0 ",
        " \n",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [row[1] for row in EDGE_CASE_ROWS] + ["again " * 100_000]
    stats_df = documents(spark, texts).withColumn(
        "counts", text_statistics(F.col("text"))
    )
    actual = [counts.asDict() for counts in column(stats_df, "counts")]
    assert actual == [compute_expected_stats(text or "") for text in texts]


def test_chi_square_quantiles():
    actual = [chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 2), (0.999, 6)]]
    assert actual == pytest.approx([3.841, 1.386, 22.458], abs=0.001)


def test_mcd_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    clean = rng.multivariate_normal([1, -2], covariance, 8000)
    contaminated = np.concatenate([clean, rng.normal([8, -9], 0.3, (2000, 2))])
    rows = [("clean", x) for x in clean.tolist()] + [
        ("dirty", x) for x in contaminated.tolist()
    ]
    points = create_df(
        spark, "population string, x array<double>", [*rows, ("single", [3.0, 3.0])]
    )
    with scratch_space(spark) as materialize:
        estimates = index_by_key(
            fit_mcd(materialize(points), [0.01, 0.01], materialize).toArrow(),
            "population",
        )
    fitted_cov = {
        k: np.linalg.inv(np.reshape(row["precision"], (2, 2)))
        for k, row in estimates.items()
    }
    assert fitted_cov["clean",] == pytest.approx(covariance, rel=0.08)
    assert estimates["dirty",]["centre"] == pytest.approx([1, -2], abs=0.1)
    assert fitted_cov["dirty",] / fitted_cov["dirty",][1, 1] == pytest.approx(
        covariance, rel=0.08
    )
    assert fitted_cov["single",] == pytest.approx(np.eye(2) * 0.01**2)


def test_sample_results_match_reference_sql_and_quality_labels(sample):
    result = sample.run(queries.rule_verdicts)
    assert_tables_equal(
        result.drop_columns(["kept", "distance"]),
        sample.sql(queries_sql.TEXT_COUNTS_SQL),
    )
    actual = index_by_key(result, "doc_id")
    passed_by_label = {0: [], 1: []}
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())
    for key, label in index_by_key(sample.sql("FROM labels"), "doc_id").items():
        if not actual[key]["base_failed"]:
            passed_by_label[label["quality"]].append(actual[key]["kept"])
    assert np.mean(passed_by_label[1]) > 0.99 and np.mean(passed_by_label[0]) < 0.1


def test_outlier_baseline_is_per_source_and_unaffected_by_duplicates(spark):
    def generate_code(seed):
        return generate_text(seed, 200).replace(" ", " | ")

    inliers = [(generate_text(n, 200), "books") for n in range(300)] + [
        (generate_code(n), None) for n in range(60)
    ]
    outliers = [(generate_code("copied"), "books")] * 900 + [
        (generate_text(1, 200), None),
        (generate_code(2), "tiny"),
    ]
    texts = [*inliers, (generate_text(3, 200), "tiny"), *outliers]
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, t, "north", s, 0) for n, (t, s) in enumerate(texts)],
    )
    assert column(apply_quality_rules(docs), "kept") == [True] * 361 + [False] * 902


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    edge_case_df, empty_df = parallel_map(apply_quality_rules, [odd_docs, no_docs])
    assert edge_case_df.count() == len(EDGE_CASE_ROWS) and empty_df.collect() == []
    passed_rows = collect_sorted_tuples(
        edge_case_df.where("kept"), "doc_id", "distance"
    )
    assert passed_rows == [(doc_id, None) for doc_id in (None, None, 5, 5, 6, 7)]
