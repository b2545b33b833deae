"""Unsupervised quality checks: two fixed rules, then robust outlier detection by language and source.

Only built-in Spark functions run on the executors. Texts are read once and never shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampwatch.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
    join_estimates,
)
from stampwatch.llm.text_statistics import text_statistics
from stampwatch.operators.joins import lookup_join, sparse_salted_join
from stampwatch.state.folders import PersistFn, materialize, scratch_space

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Feature expressions, transformed to be roughly normal, mapped to their minimum standard deviation.
# The floor matters for near-constant features: most documents have no symbols or duplicate lines.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.04,
    "asin(sqrt(n_distinct_words / n_words))": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
}

# Ratios are also subject to sampling noise, so for a text of n words the population covariance is
# scaled by 1 + NOISE_WORDS / n.
NOISE_WORDS = 50


def apply_quality_rules(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    tail: float = 1e-5,
    support: float = 0.75,
    min_population: int = 50,
) -> DataFrame:
    """Return each document's `doc_id`, `text_statistics`, `base_failed`, `distance` and `kept`.

    `base_failed` flags texts with fewer than `MIN_WORDS` words (including null and empty texts) or
    with more than `MAX_REPEAT_PERCENT` percent of their words in repeats. Any other document is
    kept unless the Mahalanobis `distance` of its `FEATURES` has a tail probability below `tail`,
    under a normal distribution fitted to the most concentrated `support` fraction of its population.

    Populations are formed by grouping on the `by` columns, including null values. Feature vectors
    are deduplicated so that duplicate documents cannot dominate an estimate. A population smaller
    than `min_population` falls back to the grouping without the last column, and so on up to all
    documents. If that is still too small, `distance` is null and only the fixed rules apply.
    """
    group_cols = [F.col(name).cast("string") for name in by]
    lineage = F.array(
        [F.to_json(F.array(F.lit(""), *group_cols[:n])) for n in range(len(by) + 1)]
    )
    counts = text_statistics(F.col("text")).alias("counts")
    counts_df = materialize(docs.select("doc_id", lineage.alias("lineage"), counts))
    stats_df = counts_df.select("doc_id", "lineage", "counts.*")
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    features_df = stats_df.selectExpr(
        "*",
        f"{failed_expr} AS base_failed",
        f"IF({failed_expr}, NULL, array({', '.join(FEATURES)})) AS x",
    )
    with scratch_space(docs.sparkSession) as persist:
        points = persist(
            features_df.where("NOT base_failed").select("lineage", "x").distinct()
        )
        populations = materialize(_assign_populations(points, min_population, persist))
        members = points.select(F.explode("lineage").alias("population"), "x")
        population_keys = persist(populations.select("population").distinct())
        training_points = lookup_join(
            members, population_keys, ["population"], "x", otherwise=sparse_salted_join
        )
        estimates = materialize(
            fit_mcd(persist(training_points), list(FEATURES.values()), persist, support)
        )
    with_population = lookup_join(
        features_df,
        populations,
        ["lineage"],
        "doc_id",
        "left",
        None,
        sparse_salted_join,
    )
    with_estimates = join_estimates(
        with_population, estimates, estimates.count(), "left", "doc_id"
    )
    noise_factor = 1 + NOISE_WORDS / F.col("n_words")
    distance = F.when(
        ~F.col("base_failed"),
        F.sqrt(squared_mahalanobis_distance(len(FEATURES)) / noise_factor),
    )
    max_distance = math.sqrt(chi_square_quantile(1 - tail, len(FEATURES)))
    passes_rules = ~F.col("base_failed") & (
        F.coalesce("distance", F.lit(0)) <= max_distance
    )
    result = with_estimates.select(
        *features_df.drop("lineage", "x").columns, distance.alias("distance")
    )
    return result.withColumn("kept", passes_rules)


def _assign_populations(
    points: DataFrame, min_population: int, persist: PersistFn
) -> DataFrame:
    """Map each `lineage` to its most specific `population` with at least `min_population` points."""
    lineage_counts = persist(points.groupBy("lineage").count())
    levels = lineage_counts.select(
        "*", F.posexplode("lineage").alias("depth", "population")
    )
    sizes = levels.groupBy("population").agg(F.sum("count").alias("size"))
    eligible_populations = persist(sizes.where(F.col("size") >= min_population))
    eligible_levels = lookup_join(
        levels,
        eligible_populations,
        ["population"],
        "lineage",
        otherwise=sparse_salted_join,
    )
    return eligible_levels.groupBy("lineage").agg(
        F.max_by("population", "depth").alias("population")
    )
