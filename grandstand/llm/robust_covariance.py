"""Minimum covariance determinant (MCD) estimation for many groups at once, in pure Spark SQL.

The estimate is the mean and covariance of the ``support`` fraction of a group's points with the smallest covariance
determinant. It is fitted with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): compute each point's
Mahalanobis distance, keep the closest points, and refit. C-steps can converge to a local minimum, so the first few run
from several initialisations in parallel and only the best continues. Each step is one pass over all points. Moments are
pre-aggregated into narrow distance bins, reducing even the largest group to a few hundred rows before bin selection.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from grandstand.llm.frames import materialize, materialize_result
from grandstand.plans.joins import join_lookup
from grandstand.plans.once import with_column_no_pushdown

# Each initialisation uses a small fraction of the points: those nearest the median or a hash-sampled point.
_NUM_RANDOM_STARTS = 5
_INITIAL_SUPPORT_FRACTION = 0.2
_TRIAL_STEPS = 2

_BINS_PER_LOG_UNIT = 16
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 30
_MAX_BROADCAST_ESTIMATES = 50_000


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at a positive ``value``, for ``dof`` degrees of freedom."""
    shape, x = dof / 2, value / 2
    terms = (
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(1_000)
    )
    return math.fsum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, computed by bisection."""
    low, high = 0.0, 1_000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@materialize_result("robust-estimates")
def fit_estimates(
    points: DataFrame, floors: Sequence[float], support: float, min_points: int
) -> DataFrame:
    """Fit an MCD estimate to the ``point`` array column for each ``cell`` with at least ``min_points`` rows.

    ``floors`` holds one standard deviation per dimension, added in quadrature to the observed one. Without it,
    a dimension that is constant for most points would make the covariance singular. Each estimate stores the mean as
    ``m0``, ``m1``, ... and the Cholesky factor of the covariance as ``l0_0``, ``l1_0``, ...
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least a half and less than all")

    def run_c_step(estimates: DataFrame, fraction: float) -> DataFrame:
        distances = with_distance(points, estimates, len(floors)).dropna(subset="start")
        return _estimates_from_moments(
            _trimmed_moments(distances, len(floors), fraction), floors, fraction
        )

    points = materialize(points, "robust-points")
    estimates = materialize(_starts(points, floors, min_points), "robust-estimates")
    if estimates.isEmpty():
        return estimates
    for fraction in [_INITIAL_SUPPORT_FRACTION] + [support] * (_TRIAL_STEPS - 1):
        estimates = materialize(
            run_c_step(estimates, fraction).drop("gain"), "robust-estimates"
        )
    rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.round("log_det", 6), "start")
    )
    for _ in range(_MAX_ITERATIONS):
        observation = Observation()
        best = (
            run_c_step(estimates, support)
            .withColumn("place", rank)
            .filter(F.col("place") == 1)
        )
        observed = best.observe(observation, F.max("gain").alias("gain"))
        estimates = materialize(observed.drop("gain", "place"), "robust-estimates")
        if observation.get["gain"] < _CONVERGENCE_TOLERANCE:
            break
    return estimates


def with_distance(points: DataFrame, estimates: DataFrame, num_dims: int) -> DataFrame:
    """Add each point's Mahalanobis ``squared_distance`` from the estimate for its ``cell``.

    The estimate's ``start`` and ``log_det`` are also added. All three are null if the cell has no estimate.
    """
    df = join_lookup(points, estimates, ["cell"], "left", _MAX_BROADCAST_ESTIMATES)
    for i in range(num_dims):
        solved_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        df = df.selectExpr("*", f"(point[{i}] - m{i}{solved_terms}) / l{i}_{i} AS z{i}")
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in range(num_dims))
    # Pushing down a distance filter would inline each z into all later ones, doubling the expression per dimension.
    distances = with_column_no_pushdown(df, "squared_distance", F.expr(sum_of_squares))
    return distances.select(*points.columns, "start", "log_det", "squared_distance")


def _lower_triangle_indices(num_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(num_dims) for j in range(i + 1)]


def _starts(points: DataFrame, floors: Sequence[float], min_points: int) -> DataFrame:
    """Build initial estimates with diagonal covariance. Rounding keeps cardinality low for the exact median."""
    median = F.array(
        *[
            F.median(F.rint(F.col("point")[i] / floor)) * floor
            for i, floor in enumerate(floors)
        ]
    )
    samples = [
        F.min_by("point", F.xxhash64(F.lit(seed), "point"))
        for seed in range(_NUM_RANDOM_STARTS)
    ]
    cells = points.groupBy("cell").agg(
        F.count("*").alias("n"), F.array(median, *samples).alias("centres")
    )
    starts = cells.filter(F.col("n") >= min_points).select(
        "cell", F.posexplode("centres").alias("start", "centre")
    )
    mean_exprs = [f"centre[{i}] AS m{i}" for i in range(len(floors))]
    cholesky_exprs = [
        f"{floors[i] if i == j else 0}D AS l{i}_{j}"
        for i, j in _lower_triangle_indices(len(floors))
    ]
    return starts.selectExpr(
        "cell", "start", *mean_exprs, *cholesky_exprs, "0D AS log_det"
    )


def _trimmed_moments(distances: DataFrame, num_dims: int, fraction: float) -> DataFrame:
    """Compute the first and second raw moments of the ``fraction`` of points closest to each estimate."""
    dims = range(num_dims)
    triangle = _lower_triangle_indices(num_dims)
    moments = {f"m{i}": f"point[{i}]" for i in dims} | {
        f"s{i}_{j}": f"point[{i}] * point[{j}]" for i, j in triangle
    }
    distance_bin = F.floor(
        F.log(F.col("squared_distance") + 1e-6) * _BINS_PER_LOG_UNIT
    ).alias("shell")
    bins = distances.groupBy("cell", "start", "log_det", distance_bin).agg(
        F.count("*").alias("n"),
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()],
    )
    window = Window.partitionBy("cell", "start")
    remaining = (
        fraction * F.sum("n").over(window)
        - F.sum("n").over(window.orderBy("shell"))
        + F.col("n")
    )
    # The bin at the support cutoff gets a fractional weight, so no tie-breaking is needed.
    closest_bins = bins.withColumn(
        "part", F.least(remaining / F.col("n"), F.lit(1.0))
    ).filter(F.col("part") > 0)
    return closest_bins.groupBy("cell", "start", "log_det").agg(
        *[F.expr(f"sum(part * {name}) / sum(part * n) AS {name}") for name in moments]
    )


def _estimates_from_moments(
    df: DataFrame, floors: Sequence[float], fraction: float
) -> DataFrame:
    """Compute estimates from the moments in ``df``, with ``gain`` as the decrease in log determinant."""
    dims = range(len(floors))
    triangle = _lower_triangle_indices(len(floors))
    # Trimming underestimates the covariance. This factor corrects the bias for normally distributed data.
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, len(floors)), len(floors) + 2
    )

    def residual_sql(i: int, j: int) -> str:
        return f"{consistency_factor}D * (s{i}_{j} - m{i} * m{j})" + "".join(
            f" - l{i}_{k} * l{j}_{k}" for k in range(j)
        )

    for j in dims:
        pivot = f"sqrt({residual_sql(j, j)} + {floors[j] ** 2}D)"
        below_diagonal = [
            f"({residual_sql(i, j)}) / {pivot} AS l{i}_{j}" for i in dims[j + 1 :]
        ]
        df = df.selectExpr("*", f"{pivot} AS l{j}_{j}", *below_diagonal)
    log_det = "2 * (" + " + ".join(f"ln(l{i}_{i})" for i in dims) + ")"
    output_columns = [
        "cell",
        "start",
        *[f"m{i}" for i in dims],
        *[f"l{i}_{j}" for i, j in triangle],
    ]
    return df.selectExpr(
        *output_columns, f"log_det - {log_det} AS gain", f"{log_det} AS log_det"
    )
