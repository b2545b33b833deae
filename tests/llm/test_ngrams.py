"""Tests for character n-gram models (against reference formulas) and training data sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stampwatch.llm import characters, ngrams
from stampwatch.llm.training import PlattScaling, sample_within_budget, sigmoid
from stampwatch.state.folders import scratch_space
from tests.llm.support import generate_text
from tests.support import create_df, collect_sorted_tuples

TRAINING_TEXTS = [generate_text(n, 40) for n in range(5)]
EVAL_TEXTS = [generate_text("probe", 30), "", "zzz é", TRAINING_TEXTS[0]]


def extract_ngrams(text, order=3):
    padded = "\0" * (order - 1) + text + "\n"
    return [padded[start : start + order] for start in range(len(text) + 1)]


def get_continuation_counts(counts, gram):
    return [n for ngram, n in counts.items() if ngram[:-1] == gram[:-1]]


def kneser_ney(counts, gram):
    if not gram:
        return 1 / ngrams.START
    lower_order_prob = kneser_ney(Counter(ngram[1:] for ngram in counts), gram[1:])
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    continuations = get_continuation_counts(counts, gram)
    if not continuations:
        return lower_order_prob
    return (
        max(counts[gram] - discount, 0)
        + discount * len(continuations) * lower_order_prob
    ) / sum(continuations)


def witten_bell(counts, gram):
    if not gram:
        return 1 / ngrams.START
    lower_order_prob = witten_bell(
        Counter(ngram[1:] for ngram in counts.elements()), gram[1:]
    )
    continuations = get_continuation_counts(counts, gram)
    if sum(continuations) < 4 and len(gram) > 1:
        return lower_order_prob
    return (counts[gram] + len(continuations) * lower_order_prob) / (
        sum(continuations) + len(continuations)
    )


@pytest.fixture(scope="module")
def counted(spark):
    training_df = create_df(
        spark, "label string, text string", [("x", text) for text in TRAINING_TEXTS]
    )
    return ngrams.count_ngrams(training_df.coalesce(2), characters.code_points, 3)["x"]


@pytest.mark.parametrize(
    ("smooth", "probability"),
    [
        (ngrams.kneser_ney, kneser_ney),
        (lambda counts: ngrams.build_variable_order_model(counts, 4), witten_bell),
    ],
    ids=["kneser-ney", "variable order"],
)
def test_model_probabilities_match_reference_and_sum_to_one(
    counted, monkeypatch, smooth, probability
):
    monkeypatch.setattr(ngrams, "POSITIONS_AT_ONCE", 37)
    model = smooth(counted)
    counts = Counter(g for text in TRAINING_TEXTS for g in extract_ngrams(text))
    expected = [
        np.mean([-math.log2(probability(counts, g)) for g in extract_ngrams(t)])
        for t in EVAL_TEXTS
    ]
    actual = ngrams.cross_entropies([model], characters.code_points(EVAL_TEXTS))
    assert actual[:, 0] == pytest.approx(expected, abs=1e-4)
    all_continuations = np.tile(
        np.array([ord("t"), ord("h"), 0], np.uint32), (ngrams.START, 1)
    )
    all_continuations[:, -1] = np.arange(ngrams.START)
    assert np.exp2(-model.bits(all_continuations)).sum() == pytest.approx(1, abs=1e-5)


def test_word_hash_is_independent_of_position(monkeypatch):
    monkeypatch.setattr(characters, "WORDS_AT_ONCE", 7)
    texts = [generate_text(1, 300), "", generate_text(2, 300)]
    code_points = characters.code_points(texts)
    word_hashes = characters.hash_words(
        code_points,
        *characters.runs(characters.classify_code_points(code_points.values) > 0),
    )
    pairs = set(zip(" ".join(texts).split(), word_hashes.values.tolist(), strict=True))
    assert word_hashes.lengths.tolist() == [300, 0, 300]
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@pytest.mark.parametrize(
    "bounds", [(9000, 150_000), (1500, 10**9)], ids=["characters", "rows"]
)
def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark, bounds):
    examples = spark.range(20_000).selectExpr(
        "id",
        "CASE WHEN id = 0 THEN 'single' WHEN id < 3000 THEN 'rare' ELSE 'common' END AS label",
        "lpad(string(id), 100, '-') AS text",
    )
    with scratch_space(spark) as materialize:
        sample_df = sample_within_budget(examples, *bounds, materialize)
        chars_by_label = dict(
            collect_sorted_tuples(
                sample_df.groupBy("label").agg(F.sum(F.length("text")))
            )
        )
        assert chars_by_label == pytest.approx(
            {"single": 100, "rare": 52_000, "common": 52_000}, rel=0.05
        )
        assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
            sample_within_budget(examples.repartition(3), *bounds, materialize)
        )


def test_platt_scaling_recovers_parameters_and_handles_separable_scores():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 20_000)
    fitted = PlattScaling.fit(scores, rng.random(len(scores)) < sigmoid(3 * scores - 1))
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -1), abs=0.15)
    separable = PlattScaling.fit(np.array([-1.0, 1.0]), np.array([False, True]))
    assert separable(np.array([1.0])) == pytest.approx(2 / 3, abs=1e-3)
