"""Shared classifier utilities: training data sampling and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.operators.joins import lookup_join
from stampwatch.state.folders import PersistFn

# One in this many examples is held out for calibration.
CALIBRATION_STEP = 5

# Number of sampling rate buckets per factor of two, so a sample exceeds its budget by about 4%.
RATES_PER_HALVING = 16


def sample_within_budget(
    examples: DataFrame, max_rows: int, max_chars: int, persist: PersistFn
) -> DataFrame:
    """Sample distinct, untruncated texts up to about `max_rows` and `max_chars`.

    Both budgets are split equally among labels. `examples` has `id`, `label` and `text`; rows
    without a label or text are ignored. Sampling is hash-based, so it does not depend on
    partitioning. Rows are sampled by id first, so the full text column is read only once.
    The result has `label`, `text` and `calibrates`.
    """
    labelled_df = examples.where(F.col("label").isNotNull())
    candidates_df, num_labels = _sample_by_hash(
        labelled_df, F.xxhash64("id"), F.lit(1), max_rows, persist
    )
    candidates_df = persist(candidates_df.where(F.col("text") != ""))
    sampled_df, _ = _sample_by_hash(
        candidates_df, F.xxhash64("id", "text"), F.length("text"), max_chars, persist
    )
    return deduplicate_examples(sampled_df, num_labels, persist)


def deduplicate_examples(
    examples: DataFrame, num_labels: int, persist: PersistFn
) -> DataFrame:
    """Deduplicate on `label` and `text`, and flag the calibration split in `calibrates`.

    `num_labels` is an upper bound on the number of distinct labels.
    """
    distinct_df = persist(examples.select("label", "text").distinct())
    # Always train on each label's lowest-hash text, so no label is held out entirely.
    text_hash = F.xxhash64("text")
    min_hashes_df = distinct_df.groupBy("label").agg(F.min(text_hash).alias("first"))
    is_held_out = is_calibration_example(text_hash) & (text_hash != F.col("first"))
    joined_df = lookup_join(
        distinct_df, min_hashes_df, ["label"], "text", size=num_labels
    )
    return joined_df.select("label", "text", is_held_out.alias("calibrates"))


def _sample_by_hash(
    df: DataFrame, row_hash: Column, weight: Column, budget: int, persist: PersistFn
) -> tuple[DataFrame, int]:
    """Sample each label's rows in hash order, up to its share of the budget.

    Returns the sample and the number of labels. Per-label thresholds come from a histogram of the
    hashes, which avoids sorting a label's rows or moving them to a single partition.
    """
    uniform = (F.shiftrightunsigned(row_hash, 11) + 1) / 2.0**53
    bucketed_df = df.withColumn("rate", F.floor(F.log2(uniform) * RATES_PER_HALVING))
    histogram_df = persist(
        bucketed_df.groupBy("label", "rate").agg(F.sum(weight).alias("weight"))
    )
    num_labels = histogram_df.select("label").distinct().count()
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("label").orderBy("rate")
    ) - F.col("weight")
    thresholds_df = (
        histogram_df.withColumn("before", preceding_weight)
        .where(F.col("before") < budget / max(num_labels, 1))
        .groupBy("label")
        .agg(F.max("rate").alias("limit"))
    )
    sampled_df = lookup_join(
        bucketed_df, thresholds_df, ["label"], "id", size=num_labels
    ).where("rate <= limit")
    return sampled_df.select(df.columns), num_labels


def is_calibration_example(text_hash: Column) -> Column:
    """Return whether an example is held out for calibration. Duplicate texts share a split."""
    return F.pmod(text_hash, F.lit(CALIBRATION_STEP)) == 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def soft_targets(is_positive: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which lie further from 0 and 1 for smaller classes."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    return np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, logits) - targets * logits))


@dataclass(frozen=True)
class PlattScaling:
    """Logistic calibration that maps a score to the probability of the positive class."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    def of_column(self, score: Column) -> Column:
        return 0.5 + 0.5 * F.tanh(0.5 * (self.slope * score + self.intercept))

    @classmethod
    def fit(cls, scores: np.ndarray, is_positive: np.ndarray) -> "PlattScaling":
        """Fit by maximum likelihood, using Newton's method with backtracking line search."""
        features = np.column_stack([scores, np.ones(len(scores))])
        targets = soft_targets(is_positive)
        weights = np.zeros(2)
        while True:
            logits = features @ weights
            probs, loss = sigmoid(logits), log_loss(logits, targets)
            hessian = (features.T * (probs * (1 - probs))) @ features + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (probs - targets))
            candidates = (weights - step / 2**halvings for halvings in range(30))
            new_weights = next(
                (
                    w
                    for w in candidates
                    if log_loss(features @ w, targets) < loss - 1e-9
                ),
                None,
            )
            if new_weights is None:
                return cls(*weights.tolist())
            weights = new_weights

    @classmethod
    def fit_table(cls, scored_df: DataFrame) -> "PlattScaling":
        """Distributed version of `fit` for a persisted DataFrame of `score` and `positive`.

        Only aggregates are collected to the driver. Returns the default parameters unless both
        classes are present.
        """
        score = F.col("score")
        is_positive = F.col("positive")
        num_positive, num_negative = scored_df.agg(
            F.count_if(is_positive), F.count_if(~is_positive)
        ).first()
        if not num_positive or not num_negative:
            return cls()
        target = F.when(is_positive, (num_positive + 1) / (num_positive + 2)).otherwise(
            1 / (num_negative + 2)
        )

        def compute_newton_step(weights: np.ndarray) -> tuple[float, np.ndarray, float]:
            """Return the loss at `weights`, the Newton step, and the expected loss reduction."""
            scaling = cls(*weights.tolist())
            logit = scaling.slope * score + scaling.intercept
            prob = scaling.of_column(score)
            loss = (
                F.greatest(logit, F.lit(0.0))
                + F.log1p(F.exp(-F.abs(logit)))
                - target * logit
            )
            error, variance = prob - target, prob * (1 - prob)
            terms = (
                loss,
                error * score,
                error,
                variance * score * score,
                variance * score,
                variance,
            )
            # Decimal sums are exact, so the fit does not depend on partitioning.
            sums = scored_df.agg(
                *(F.sum(term.cast("decimal(38, 15)")) for term in terms)
            ).first()
            total_loss, *gradient, h_slope, h_cross, h_intercept = map(float, sums)
            hessian = np.array(
                [[h_slope, h_cross], [h_cross, h_intercept]]
            ) + 1e-9 * np.eye(2)
            step = np.linalg.lstsq(hessian, gradient)[0]
            return total_loss, step, step @ gradient / 2

        weights = np.zeros(2)
        loss, step, expected_gain = compute_newton_step(weights)
        while expected_gain > 1e-9:
            candidate = compute_newton_step(weights - step)
            if candidate[0] < loss:
                weights = weights - step
                loss, step, expected_gain = candidate
            else:
                step, expected_gain = step / 2, expected_gain / 2
        return cls(*weights.tolist())
