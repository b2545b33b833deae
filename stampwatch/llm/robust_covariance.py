"""Minimum covariance determinant (MCD) estimates for many populations at once, in Spark SQL.

The MCD is the mean and covariance of the fixed-size subset whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from
deterministic initial estimates (Hubert, Rousseeuw and Verdonck, 2012). A final reweighting step
refits on all inliers to improve precision. Only counts are collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampwatch.frames import union_by_name
from stampwatch.operators.joins import lookup_join, sparse_salted_join
from stampwatch.state.folders import PersistFn

# Resolution of the log-scale distance histogram, which ranks points without a full sort.
BINS_PER_DOUBLING = 16

# An estimate has converged when a step lowers its log determinant by less than this.
MIN_IMPROVEMENT = 0.01

# The reweighting step keeps points within the distance covering about this fraction of normal data.
INLIER_QUANTILE = 0.975

# Approximate size of one estimate, measured in rows of a typical lookup table.
ROW_WEIGHT = 10

# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

_ESTIMATE_COLUMNS = ("population", "start", "log_det")


def fit_mcd(
    points: DataFrame,
    min_deviations: Sequence[float],
    persist: PersistFn,
    support: float = 0.75,
) -> DataFrame:
    """Estimate the `centre` and row-major `precision` matrix of each `population` of vectors `x`.

    The squared `min_deviations` are added to the variances, so an estimate exists even if most
    points share a value in one coordinate. The estimate is scaled for consistency on normal data.
    """
    num_dims = len(min_deviations)
    support_cutoff = chi_square_quantile(support, num_dims)
    # The bin that straddles the support boundary gets a fractional weight.
    estimate_window = Window.partitionBy(*_ESTIMATE_COLUMNS)
    preceding_count = F.sum("n").over(estimate_window.orderBy("bin")) - F.col("n")
    support_weight = F.least(
        (support * F.sum("n").over(estimate_window) - preceding_count) / F.col("n"),
        F.lit(1.0),
    )
    active = persist(_compute_initial_estimates(points, min_deviations))
    converged = []
    num_active = num_initial = active.count()
    # Determinants decrease at each step and are bounded below, so the loop terminates.
    while num_active or not converged:
        moments = _compute_trimmed_moments(
            join_estimates(points, active, num_active), num_dims, support_weight
        )
        updated = persist(
            _estimate_from_moments(moments, min_deviations, support_cutoff)
        )
        converged.append(updated.where(F.col("gain") < MIN_IMPROVEMENT))
        active = updated.where(F.col("gain") >= MIN_IMPROVEMENT)
        num_active = active.count()
    best = F.min(F.struct("log_det", "start", "centre", "precision")).alias("best")
    best_estimates = (
        union_by_name(converged)
        .groupBy("population")
        .agg(best)
        .select("population", "best.*")
    )
    inlier_bins = math.ceil(
        math.log2(1 + chi_square_quantile(INLIER_QUANTILE, num_dims))
        * BINS_PER_DOUBLING
    )
    inlier_weight = F.when(F.col("bin") < inlier_bins, 1.0)
    moments = _compute_trimmed_moments(
        join_estimates(points, best_estimates, num_initial), num_dims, inlier_weight
    )
    reweighted = _estimate_from_moments(
        moments, min_deviations, 2 ** (inlier_bins / BINS_PER_DOUBLING) - 1
    )
    return reweighted.select("population", "centre", "precision")


def join_estimates(
    points: DataFrame,
    estimates: DataFrame,
    num_estimates: int,
    how: str = "inner",
    salt_col: str = "x",
) -> DataFrame:
    """Join points to estimates, with a broadcast join if there are few, otherwise a salted join."""
    lookup_size = num_estimates * ROW_WEIGHT
    return lookup_join(
        points,
        estimates,
        ["population"],
        salt_col,
        how,
        lookup_size,
        sparse_salted_join,
    )


def squared_mahalanobis_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `x` from `centre` under `precision`."""
    offsets = [f"(x[{i}] - centre[{i}])" for i in range(num_dims)]
    terms = (
        f"{1 + (i < j)} * precision[{i * num_dims + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(num_dims), 2)
    )
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    powers = (
        shape + n for n in range(int(half_value + 10 * math.sqrt(half_value)) + 50)
    )
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        too_low = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if too_low else (low, mid)
    return high


def _compute_initial_estimates(
    points: DataFrame, min_deviations: Sequence[float]
) -> DataFrame:
    """Return two diagonal estimates per population: from median and IQR, and mean and variance."""
    num_dims = len(min_deviations)
    quartiles = [
        f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 100)"
        for i in range(num_dims)
    ]
    robust = [
        (f"{q}[1]", f"pow(({q}[2] - {q}[0]) / {NORMAL_IQR}, 2)") for q in quartiles
    ]
    classical = [(f"avg(x[{i}])", f"var_pop(x[{i}])") for i in range(num_dims)]

    def build_estimate(start_id: int, moments: list[tuple[str, str]]) -> Column:
        precision = [
            F.expr(
                f"1 / ({moments[i][1]} + {min_deviations[i] ** 2}D)" if i == j else "0D"
            )
            for i, j in product(range(num_dims), repeat=2)
        ]
        return F.struct(
            F.lit(start_id).alias("start"),
            F.array([F.expr(centre) for centre, _ in moments]).alias("centre"),
            F.array(precision).alias("precision"),
            F.lit(math.inf).alias("log_det"),
        )

    estimates = F.array(build_estimate(0, robust), build_estimate(1, classical)).alias(
        "starts"
    )
    return (
        points.groupBy("population")
        .agg(estimates)
        .select("population", F.inline("starts"))
    )


def _compute_trimmed_moments(
    joined: DataFrame, num_dims: int, bin_weight: Column
) -> DataFrame:
    """Compute the first and second raw moments of the points closest to each estimate.

    One pass aggregates map-side by distance bin, so a population of any size reduces to a few
    hundred rows. Each `bin` of `n` points is then weighted by `bin_weight`.
    """
    pairs = combinations_with_replacement(range(num_dims), 2)
    products = {f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs}
    terms = {f"m{i}": f"x[{i}]" for i in range(num_dims)} | products
    distance_bin = F.floor(
        F.log2(1 + squared_mahalanobis_distance(num_dims)) * BINS_PER_DOUBLING
    ).alias("bin")
    bins = joined.groupBy(*_ESTIMATE_COLUMNS, distance_bin).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    means = (
        F.expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms
    )
    return (
        bins.withColumn("share", bin_weight)
        .where("share > 0")
        .groupBy(*_ESTIMATE_COLUMNS)
        .agg(*means)
    )


def _estimate_from_moments(
    moments: DataFrame, min_deviations: Sequence[float], cutoff: float
) -> DataFrame:
    """Build estimates, correcting for truncation of normal data at squared distance `cutoff`."""
    num_dims = len(min_deviations)
    consistency_factor = chi_square_cdf(cutoff, num_dims) / chi_square_cdf(
        cutoff, num_dims + 2
    )
    covariance = ", ".join(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        f" + {min_deviations[i] ** 2 * (i == j)}D"
        for i, j in product(range(num_dims), repeat=2)
    )
    return moments.withColumn(
        "swept", _sweep_matrix(F.expr(f"array({covariance})"), num_dims)
    ).selectExpr(
        "population",
        "start",
        f"array({', '.join(f'm{i}' for i in range(num_dims))}) AS centre",
        "transform(swept.matrix, value -> -value) AS precision",
        "log_det - swept.log_det AS gain",
        "swept.log_det AS log_det",
    )


def _sweep_matrix(matrix: Column, num_dims: int) -> Column:
    """Apply the sweep operator to get a positive definite matrix's negated inverse and log-det."""

    def sweep(state: Column, k: Column) -> Column:
        entries = state["matrix"]
        pivot = state["matrix"][k * num_dims + k]

        def update_entry(value: Column, index: Column) -> Column:
            i = (index / num_dims).cast("int")
            j = index % num_dims
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(
                    value
                    - entries[i * num_dims + k] * entries[k * num_dims + j] / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(entries, update_entry).alias("matrix"), log_det.alias("log_det")
        )

    initial = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(num_dims - 1)), initial, sweep)
