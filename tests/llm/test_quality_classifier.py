import zlib

import numpy as np
import pytest

from stampwatch.llm import network, queries, random_indexing
from stampwatch.llm.quality_classifier import (
    fit_quality_classifier,
    filter_high_quality,
    score_quality,
)
from stampwatch.llm.training import log_loss, sigmoid
from tests.llm.support import EDGE_CASE_ROWS, column, documents, generate_text
from tests.support import index_by_key, create_df, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_labels_of_held_out_documents(sample):
    predictions = index_by_key(sample.run(queries.quality_scores), "doc_id")
    assert len(predictions) == len(sample.sql("FROM documents"))
    for key, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(b"%d" % key) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labels = index_by_key(sample.sql("FROM labels"), "doc_id")
    held_out = [key for key in labels if predictions[key]["held_out"]]
    errors = [predictions[key]["score"] - labels[key]["quality"] for key in held_out]
    assert np.mean(np.abs(errors) < 0.5) >= 0.97
    assert np.mean(np.square(errors)) <= 0.03


def test_similar_contexts_give_similar_vectors_and_pooling_is_batch_size_invariant(
    spark, monkeypatch
):
    texts = [
        "we feed the cat every day",
        "we feed the dog every day",
        "rain fell on it",
    ] * 5
    word_vectors = random_indexing.fit_word_vectors(documents(spark, texts).coalesce(2))
    cat, dog, rain = word_vectors.pool(["cat", "dog", "rain"])[:, :64]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and abs(cat @ rain) < 0.5
    single_batch = word_vectors.pool(["", " ".join(texts), "it it it it"])
    assert not single_batch[0].any() and single_batch[2, -3] == 0.75
    monkeypatch.setattr(random_indexing, "WORDS_AT_ONCE", 7)
    assert word_vectors.pool([" ".join(texts)])[0] == pytest.approx(
        single_batch[1], abs=1e-4
    )


def test_word_vectors_use_all_documents_and_are_independent_of_partitioning(spark):
    texts = [
        "good text",
        "### ###",
        *["we feed the cat", "we feed the dog"] * 5,
        "once " * 9,
    ]
    docs = documents(spark, texts)
    labels = create_df(spark, LABEL_SCHEMA, [(0, 1), (1, 0)])
    word_vectors = fit_quality_classifier(docs.repartition(3), labels).words
    frequent_words, _ = random_indexing.split_words(["we feed the cat dog"])
    assert sorted(word_vectors.vocabulary) == sorted(frequent_words.values)
    single_partition = random_indexing.fit_word_vectors(docs.coalesce(1))
    assert np.array_equal(word_vectors.vectors, single_partition.vectors)


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs = documents(spark, [generate_text(0), "### " * 50])
    labels = create_df(
        spark, LABEL_SCHEMA, [(0, 1), (0, 1), (1, 0), *((n, 1) for n in range(2, 500))]
    )
    good_score, bad_score = column(
        score_quality(docs, fit_quality_classifier(docs, labels, 2)), "score"
    )
    assert bad_score < 0.5 < good_score


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(network, "STEPS", 3)
    monkeypatch.setattr(network, "WEIGHT_DECAY", 0)
    inputs = np.random.default_rng(0).normal(size=(20, 3))
    targets = inputs[:, 0] > 0
    net = network.train_network(inputs, targets, 4)
    for parameter, gradient in zip(
        net.parameters(), net.gradients(inputs, targets), strict=True
    ):
        base_loss = log_loss(net.layers(inputs)[1], targets)
        parameter.flat[0] += 1e-6
        loss_delta = log_loss(net.layers(inputs)[1], targets) - base_loss
        assert loss_delta / 1e-6 / len(inputs) == pytest.approx(
            gradient.flat[0], abs=1e-4
        )


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(9000, 2))
    true_probs = sigmoid(4 * inputs[:, 0] * inputs[:, 1])
    labels = rng.random(len(true_probs)) < true_probs
    uncalibrated = network.train_network(inputs[:3000], labels[:3000], 32)
    calibrated = uncalibrated.calibrated(inputs[3000:6000], labels[3000:6000])
    errors = [
        np.abs(net.probabilities(inputs) - true_probs)[6000:].mean()
        for net in (calibrated, uncalibrated)
    ]
    assert errors[0] < min(errors[1], 0.06)


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 0),
        (2, 0),
        (5, 1),
        (5, 1),
        (6, 0),
        (8, None),
        (None, 1),
        (9, 7),
        (404, 1),
    ]
    classifier = fit_quality_classifier(
        odd_docs, create_df(spark, LABEL_SCHEMA, labels)
    )
    scores = collect_sorted_tuples(
        score_quality(odd_docs, classifier), "doc_id", "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3]
    filtered_df = filter_high_quality(odd_docs, classifier)
    assert filtered_df.columns == odd_docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.5
    ]


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 0.5), ([(0, 1), (1, 1), (2, 1)], 0.75)]
)
def test_falls_back_to_sample_prior_when_a_class_is_missing(
    spark, no_docs, labels, prior
):
    docs = documents(spark, [generate_text(n) for n in range(3)])
    classifier = fit_quality_classifier(
        docs, create_df(spark, LABEL_SCHEMA, labels), max_examples=2
    )
    assert column(score_quality(docs, classifier), "score") == [prior] * 3
    assert score_quality(no_docs, classifier).collect() == []
