"""Document quality classifier: a two-layer network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampwatch.llm.network import Network, train_network
from stampwatch.llm.random_indexing import WordVectors, fit_word_vectors
from stampwatch.llm.tasks import to_list_array, make_text_udf, to_matrix
from stampwatch.llm.training import is_calibration_example
from stampwatch.operators.joins import lookup_join
from stampwatch.state.folders import scratch_space

# Round away floating-point noise in matrix products, which varies with batch size.
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality. If training lacked a class, `network` is None and scores are `prior`."""

    words: WordVectors
    network: Network | None
    prior: float

    def score(self, texts: list[str]) -> pa.Array:
        if self.network is None:
            return pa.array(np.full(len(texts), self.prior))
        return pa.array(
            self.network.probabilities(self.words.pool(texts)).round(SCORE_DECIMALS)
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    vector_size: int = 64,
    max_words: int = 8192,
    hidden_units: int = 32,
) -> QualityClassifier:
    """Train a classifier to predict `labels` (`doc_id`, `quality` 0 or 1) from document text.

    The word vectors are unsupervised and are fitted on all documents. The network is trained on
    the `max_examples` labelled documents with the lowest `doc_id` hash. Null labels and labels
    with no matching document are ignored, and examples are deduplicated. A fifth of the examples
    is held out to calibrate the temperature.
    """
    spark = docs.sparkSession
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    texts = docs.select("doc_id", "text")
    words = fit_word_vectors(texts, vector_size, max_words)
    with scratch_space(spark) as persist:
        sampled_labels = persist(
            matched_labels.orderBy(F.xxhash64("doc_id"), "quality").limit(max_examples)
        )
        labelled = lookup_join(
            texts, sampled_labels, ["doc_id"], "text", size=max_examples
        )
        examples = persist(labelled.select("text", "quality").distinct())
        features_df = examples.select(
            F.xxhash64("text", "quality").alias("order"),
            is_calibration_example(F.xxhash64("text")).alias("aside"),
            (F.col("quality") == 1).alias("good"),
            make_text_udf(spark, _pooled, "array<double>", words)("text").alias(
                "features"
            ),
        )
        table = features_df.toArrow().sort_by("order")
    features = to_matrix(table["features"], words.pooled_size)
    targets = table["good"].to_numpy()
    holdout = table["aside"].to_numpy().copy()
    prior = (targets.sum() + 1) / (len(targets) + 2)
    if targets.all() or not targets.any():
        return QualityClassifier(words, None, prior)
    # Always keep the first example of each class in the training set.
    holdout[[targets.argmin(), targets.argmax()]] = False
    network = train_network(features[~holdout], targets[~holdout], hidden_units)
    return QualityClassifier(
        words, network.calibrated(features[holdout], targets[holdout]), prior
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add `score`, the predicted probability of label 1. Uses only `text` and needs no shuffle.

    Null and empty texts are scored as the zero vector. A classifier trained on a single class
    returns the smoothed class prior for every text, and one trained on no examples returns 0.5.
    """
    return docs.withColumn("score", _predict_quality(docs, classifier))


def filter_high_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that `score_quality` scores at least `min_score`, schema unchanged."""
    return docs.where(_predict_quality(docs, classifier) >= min_score)


def _predict_quality(docs: DataFrame, classifier: QualityClassifier) -> Column:
    return make_text_udf(
        docs.sparkSession, QualityClassifier.score, "double", classifier
    )("text")


def _pooled(words: WordVectors, texts: list[str]) -> pa.Array:
    return to_list_array(words.pool(texts))
