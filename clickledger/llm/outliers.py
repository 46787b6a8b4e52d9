"""Per-group robust distances via minimum covariance determinant (MCD), in native Spark functions.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's rows whose
covariance has the smallest determinant. The search follows FAST-MCD (Rousseeuw and Van Driessen,
1999): from several initial estimates, refit on the rows nearest to the current estimate, then
iterate the best candidate to convergence. As in the regularised variant (Boudt et al., 2020), a
fixed diagonal (here the identity) is added so that a near-constant feature does not make the
covariance singular. Scale the features accordingly.

Each step is one pre-aggregated pass over all rows. No group is sorted or collected: rows are
aggregated into narrow distance bins, and the boundary bin gets a fractional weight.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.operators.skew import materialize_lookup, join_lookup
from clickledger.sources.scratch import materialize

BINS_PER_E_FOLD = 64
TRIAL_STEPS = 2
# Iteration stops when no group's log-determinant decreases by more than this.
TOLERANCE = 1e-3


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half = dof / 2, value / 2
    powers = (shape + n for n in range(100 + int(value)))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(prob: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < prob else (low, mid)
    return high


def _lower_triangle_indices(dim: int) -> list[tuple[int, int]]:
    """Return the (row, column) indices of a lower triangle in column-major order."""
    return [(i, j) for j, i in combinations_with_replacement(range(dim), 2)]


def with_distance(df: DataFrame, estimates: DataFrame, dim: int) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of ``features`` from each estimate of ``group``."""
    joined = join_lookup(df, estimates, ["group"], "left")
    for i in range(dim):
        partial_sum = sum(F.col(f"l{i}_{j}") * F.col(f"z{j}") for j in range(i))
        residual = F.col("features")[i] - F.col(f"mean{i}") - partial_sum
        joined = joined.withColumn(f"z{i}", residual / F.col(f"l{i}_{i}"))
    distance = sum(F.col(f"z{i}") * F.col(f"z{i}") for i in range(dim))
    return joined.select(*df.columns, "start", "lowest", distance.alias("distance"))


def _moment_exprs(dim: int) -> dict[str, Column]:
    x = F.col("features")
    products = {f"product{i}_{j}": x[i] * x[j] for i, j in _lower_triangle_indices(dim)}
    return {f"mean{i}": x[i] for i in range(dim)} | products


def _estimate_from_moments(
    moments: DataFrame, dim: int, consistency: float
) -> DataFrame:
    """Compute the mean and Cholesky factor from averaged moments.

    ``lowest`` is the minimum log-determinant so far; ``gain`` is the improvement in this step.
    """
    for i, j in _lower_triangle_indices(dim):
        covariance = F.col(f"product{i}_{j}") - F.col(f"mean{i}") * F.col(f"mean{j}")
        partial_sum = sum(F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j))
        residual = consistency * covariance + float(i == j) - partial_sum
        entry = F.sqrt(residual) if i == j else residual / F.col(f"l{j}_{j}")
        moments = moments.withColumn(f"l{i}_{j}", entry)
    log_determinant = 2 * sum(F.log(f"l{i}_{i}") for i in range(dim))
    return moments.select(
        "group",
        "start",
        *(f"mean{i}" for i in range(dim)),
        *(f"l{i}_{j}" for i, j in _lower_triangle_indices(dim)),
        (F.col("lowest") - log_determinant).alias("gain"),
        F.least("lowest", log_determinant).alias("lowest"),
    )


def _initial_estimates(df: DataFrame, dim: int, n_starts: int) -> DataFrame:
    """Build initial estimates from the medians and from random subsets of ``dim`` + 1 rows.

    The median-based estimate uses the identity covariance.
    """
    # Round the values to keep the median aggregation's histograms small.
    medians = [
        F.median(F.rint(F.col("features")[i] * 8) / 8).alias(f"mean{i}")
        for i in range(dim)
    ]
    identity = {
        f"l{i}_{j}": F.lit(float(i == j)) for i, j in _lower_triangle_indices(dim)
    }
    median_init = (
        df.groupBy("group").agg(*medians).withColumns({**identity, "start": F.lit(0)})
    )

    # Spark applies the per-window row limit in each task, before the shuffle.
    sample_window = Window.partitionBy("group", "start").orderBy(
        F.xxhash64("start", "features")
    )
    subsets = (
        df.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(n_starts))))
        .withColumn("drawn", F.row_number().over(sample_window))
        .filter(F.col("drawn") <= dim + 1)
        .groupBy("group", "start", F.lit(math.inf).alias("lowest"))
        .agg(*(F.avg(expr).alias(name) for name, expr in _moment_exprs(dim).items()))
    )
    estimates = median_init.unionByName(
        _estimate_from_moments(subsets, dim, 1.0), allowMissingColumns=True
    )
    return estimates.withColumn("lowest", F.lit(math.inf))


def _run_concentration_step(
    df: DataFrame, estimates: DataFrame, dim: int, support: float
) -> DataFrame:
    moments = _moment_exprs(dim)
    trial_keys = ["group", "start", "lowest"]
    bins = (
        with_distance(df, estimates, dim)
        .groupBy(
            *trial_keys, F.floor(F.log1p("distance") * BINS_PER_E_FOLD).alias("bin")
        )
        .agg(
            F.count("*").alias("n"),
            *(F.sum(expr).alias(name) for name, expr in moments.items()),
        )
    )
    trial_window = Window.partitionBy("group", "start")
    n_closer = F.sum("n").over(trial_window.orderBy("bin")) - F.col("n")
    n_needed = F.ceil(support * F.sum("n").over(trial_window)) - n_closer
    weight = F.col("share")
    support_moments = (
        bins.withColumn(
            "share", F.greatest(F.least(n_needed / F.col("n"), F.lit(1)), F.lit(0))
        )
        .groupBy(trial_keys)
        .agg(
            *(
                (F.sum(weight * F.col(m)) / F.sum(weight * F.col("n"))).alias(m)
                for m in moments
            )
        )
    )
    # Consistency factor: corrects for the lower variance of a truncated normal sample.
    consistency = support / chi_square_cdf(chi_square_quantile(support, dim), dim + 2)
    return _estimate_from_moments(support_moments, dim, consistency)


def robust_estimates(
    df: DataFrame, dim: int, support: float = 0.75, n_starts: int = 7
) -> DataFrame:
    """Estimate the robust ``mean{i}`` and Cholesky factor ``l{i}_{j}`` of each ``group``.

    ``dim`` is the length of ``features``, ``support`` the fraction of each group used for the
    estimate, and ``n_starts`` the number of random subsets tried in addition to the medians.
    Every step scans all rows.
    """
    df = materialize(df.select("group", "features"))
    trials = _initial_estimates(df, dim, n_starts)
    for _ in range(TRIAL_STEPS):
        trials = _run_concentration_step(df, trials, dim, support)
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.round("lowest", 9), "start")
    )
    estimates = materialize_lookup(
        trials.withColumn("place", rank).filter("place = 1").drop("place")
    )
    while not estimates.filter(F.col("gain") > TOLERANCE).isEmpty():
        estimates = materialize_lookup(
            _run_concentration_step(df, estimates, dim, support)
        )
    return estimates
