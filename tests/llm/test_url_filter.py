"""Tests for the URL filter. All URLs are synthetic."""

import string
from dataclasses import astuple
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stampwatch.llm import queries, queries_sql, stored_ngrams
from stampwatch.llm.training import PlattScaling, is_calibration_example
from stampwatch.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tests.llm.support import column, with_conflicting_columns
from tests.support import (
    assert_tables_equal,
    index_by_key,
    create_df,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id long, url string, verdict string"

URL_EDGE_CASES = {
    None: ("", "", None, "block"),
    "": ("", "", None, "block"),
    "example.net/en/": ("", "", None, "block"),
    "HTTP://WWW.Example.NET/en/A?x=/#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net?b=http://c.net/": ("a.net", "", None, "allow"),
    "x://É.org/fr/\n"
    + "a" * 99_999: ("É.org", "/fr/\n" + "a" * 99_999, "org/fr/", "allow"),
}


def test_verdict_uses_matching_rule_and_falls_back_to_model(sample):
    result = sample.run(queries.url_verdicts)
    rule_matches = sample.sql(queries_sql.LONGEST_URL_RULES_SQL)
    assert_tables_equal(result.select(range(4)), rule_matches.select(range(4)))
    expected = index_by_key(rule_matches, "page_id")
    actual = index_by_key(result, "page_id")
    for key, row in actual.items():
        model_verdict = "block" if row["block_probability"] > 0.5 else "allow"
        assert row["verdict"] == (expected[key]["verdict"] or model_verdict)
    assert {row["verdict"] for row in actual.values() if not row["rule"]} == {
        "allow",
        "block",
    }


def test_classifies_held_out_urls_with_calibrated_probabilities(spark):
    rng = Random(0)
    words_by_label = {
        "allow": "news library garden science museum school recipe travel".split(),
        "block": "jackpot winbig freecash bonus lucky prize spins cheap".split(),
    }

    def make_page(page_id):
        label, flipped_label = rng.sample(list(words_by_label), 2)
        url = f"https://{'-'.join(rng.sample(words_by_label[label], 3))}.example/{page_id}"
        return page_id, url, label if rng.random() < 0.9 else flipped_label

    pages_df = create_df(spark, PAGE_SCHEMA, map(make_page, range(4000)))
    holdout_df = pages_df.where("page_id >= 3000")
    classified_df = classify_urls(
        holdout_df, fit_url_model(pages_df.where("page_id < 3000"))
    )
    assert (
        np.mean(
            np.array(column(classified_df, "verdict")) == column(holdout_df, "verdict")
        )
        > 0.86
    )
    confidence = (
        np.abs(np.array(column(classified_df, "block_probability")) - 0.5) + 0.5
    )
    assert 0.85 < confidence.mean() < 0.94


def test_handles_url_edge_cases_tied_rules_and_empty_training_set(spark):
    rows = [(n, url, None) for n, url in enumerate(URL_EDGE_CASES)]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, rows * 2)
    ).coalesce(1)
    model = fit_url_model(pages_df)
    classified_df = classify_urls(pages_df, model, queries.URL_RULES)
    actual = collect_sorted_tuples(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert (
        actual[::2]
        == actual[1::2]
        == [(n, *row) for n, row in enumerate(URL_EDGE_CASES.values())]
    )
    tied_rules = [UrlRule("allow", "example.net"), UrlRule("block", "example.net")]
    assert (
        column(
            classify_urls(pages_df.where("page_id = 3"), model, tied_rules), "verdict"
        )
        == ["block"] * 2
    )
    assert classify_urls(pages_df.limit(0), model).collect() == []


def test_large_corpus_uses_every_url_for_training_or_calibration(spark):
    # Each URL ends in a unique character, which is in a model's vocabulary only if it trained on that URL.
    def make_page(code_point):
        word = "news" if code_point % 3 and code_point % 7 else "spins"
        url = f"https://a.example/{word * 200}/{chr(code_point)}"
        return code_point, url, "allow" if code_point % 3 else "block"

    pages_df = create_df(
        spark, PAGE_SCHEMA, map(make_page, range(0x4E00, 0x4E00 + 5000))
    )
    model = fit_url_model(pages_df)
    hashed_df = pages_df.withColumn("hash", F.xxhash64("url"))
    min_hashes = [
        min_hash for _, min_hash in hashed_df.groupBy("verdict").min("hash").collect()
    ]
    is_calibration = is_calibration_example(F.col("hash")) & ~F.col("hash").isin(
        min_hashes
    )
    for verdict, ngram_model in zip(["allow", "block"], model.models, strict=True):
        code_points = collect_sorted_tuples(
            hashed_df.where(~is_calibration & (F.col("verdict") == verdict)), "page_id"
        )
        unigrams, _ = ngram_model.levels[0]
        assert unigrams.get(np.array(code_points, np.uint32))[0].all()
    calibration_df = hashed_df.where(is_calibration)
    log_ratios = np.array(column(classify_urls(calibration_df, model), "log_ratio"))
    expected = PlattScaling.fit(
        log_ratios, np.array(column(calibration_df, "verdict")) == "block"
    )
    assert astuple(model.calibration) == pytest.approx(astuple(expected), rel=1e-5)


@pytest.mark.parametrize(
    "settings", [(5, 3), (3, 10**6)], ids=["usual", "no usable context"]
)
def test_stored_models_match_broadcast_models(spark, monkeypatch, settings):
    monkeypatch.setattr(stored_ngrams, "BLOCK_CHARS", 5000)
    rng = Random(0)

    def make_page(page_id):
        word = "news" if page_id % 3 and page_id % 7 else "spins"
        token = "".join(rng.choices(string.ascii_letters + string.digits + "é𝄞", k=9))
        return (
            page_id,
            f"https://{word}.example/{token}",
            "allow" if page_id % 3 else "block",
        )

    edge_cases = [(1000 + n, url, None) for n, url in enumerate(URL_EDGE_CASES)]
    source_df = create_df(
        spark, PAGE_SCHEMA, [*map(make_page, range(900)), *edge_cases, *edge_cases]
    )
    train_df = source_df.where("page_id < 600")
    pages_df = with_conflicting_columns(source_df)
    stored_model = fit_url_model(train_df, *settings, max_broadcast_ngrams=0)
    assert isinstance(stored_model.models, stored_ngrams.StoredNgramModels)
    actual_df = classify_urls(pages_df, stored_model, queries.URL_RULES)
    expected_df = classify_urls(
        pages_df, fit_url_model(train_df, *settings), queries.URL_RULES
    )
    score_columns = ["log_ratio", "block_probability"]
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_tuples(
        actual_df.drop(*score_columns)
    ) == collect_sorted_tuples(expected_df.drop(*score_columns))
    for name in score_columns:
        assert column(actual_df, name) == pytest.approx(
            column(expected_df, name), abs=1e-4
        )
    assert classify_urls(pages_df.limit(0), stored_model).collect() == []


@pytest.mark.parametrize("noise", [0, 1], ids=["separable", "overlapping"])
def test_distributed_platt_scaling_matches_local_fit_regardless_of_partitioning(
    spark, noise
):
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 500)
    is_positive = scores + rng.normal(0, noise, 500) > 1
    rows = zip(scores.tolist(), is_positive.tolist(), strict=True)
    scores_df = create_df(spark, "score double, positive boolean", rows)
    calibration = PlattScaling.fit_table(scores_df.coalesce(1))
    assert astuple(calibration) == pytest.approx(
        astuple(PlattScaling.fit(scores, is_positive)), rel=1e-5
    )
    assert PlattScaling.fit_table(scores_df.repartition(3)) == calibration
    assert PlattScaling.fit_table(scores_df.where("positive")) == PlattScaling()
