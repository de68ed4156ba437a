"""Minimum-covariance-determinant estimates for many groups at once, in SQL alone.

The estimate is the mean and covariance of the tightest share of a group's rows, which outliers
cannot drag towards themselves. It is found by concentration steps (Rousseeuw and Van Driessen,
Technometrics 1999): refit on the rows nearest to the last fit until the determinant stops falling.

A step sums moments per group and narrow band of distance, so a hot group is reduced on the map side
and never sorted. Covariances are factored by column expressions, and the fits stay a table. Each
fit stops by itself, so it is the same whatever other groups there are.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.operators.ordered import window_through_current_row
from flowtally.operators.skew import SkewJoin
from flowtally.plans.scratch import materialize

_BINS_PER_LOG_UNIT = 32
_MAX_STEPS = 20
_CONVERGENCE_TOLERANCE = 0.01
# A run of steps, with the log determinant that it had before the present one.
_RUN_KEYS = ("group", "start", "before")


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    total = term = math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
    for step in count(1):
        term *= half / (shape + step)
        if total + term == total:
            return total
        total += term


def chi_square_quantile(share: float, degrees: int) -> float:
    """The inverse of :func:`chi_square_cdf`."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _lower_triangle(size: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(size) for column in range(row + 1)]


def _moments(features: Sequence[str]) -> dict[str, str]:
    pairs = _lower_triangle(len(features))
    first = {f"sum_{i}": name for i, name in enumerate(features)}
    return (
        {"n": "1d"}
        | first
        | {f"sum_{i}_{j}": f"{features[i]} * {features[j]}" for i, j in pairs}
    )


def _compute_mean_and_cholesky(
    moments: DataFrame, size: int, inflation: float
) -> DataFrame:
    """Each run's ``mean`` and the Cholesky ``factor`` of its covariance plus the identity."""

    def rest(i: int, j: int) -> str:
        covariance = (
            f"{inflation}d * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n + {int(i == j)}"
        )
        return " - ".join([covariance, *(f"l_{i}_{k} * l_{j}_{k}" for k in range(j))])

    for j in range(size):
        column = (
            f"({rest(i, j)}) / sqrt({rest(j, j)}) as l_{i}_{j}" for i in range(j, size)
        )
        moments = moments.selectExpr("*", *column)
    return moments.selectExpr(
        *_RUN_KEYS,
        f"array({', '.join(f'sum_{i} / n' for i in range(size))}) as mean",
        f"array({', '.join(f'l_{i}_{j}' for i, j in _lower_triangle(size))}) as factor",
        f"2 * ({' + '.join(f'ln(l_{i}_{i})' for i in range(size))}) as log_determinant",
    )


def with_squared_distance(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the Mahalanobis ``squared_distance`` of the features from the row's own fit."""
    place = {cell: index for index, cell in enumerate(_lower_triangle(len(features)))}
    for i, name in enumerate(features):
        terms = [
            name,
            f"mean[{i}]",
            *(f"factor[{place[i, j]}] * z_{j}" for j in range(i)),
        ]
        rows = rows.selectExpr(
            "*", f"({' - '.join(terms)}) / factor[{place[i, i]}] as z_{i}"
        )
    parts = [f"z_{i}" for i in range(len(features))]
    total = F.expr(" + ".join(f"{z} * {z}" for z in parts))
    return rows.withColumn("squared_distance", total).drop(*parts)


def _sums(terms: dict[str, str]) -> list[Column]:
    return [F.expr(f"sum({term})").alias(name) for name, term in terms.items()]


def _build_initial_fits(
    rows: DataFrame, features: Sequence[str], min_rows: int
) -> DataFrame:
    """Two first fits per group: that of all its rows, and a ball around its medians."""
    # Rounding bounds the distinct values that the median has to count.
    medians = F.array(*[F.median(F.round(name, 1)) for name in features]).alias("mean")
    groups = rows.groupBy("group").agg(*_sums(_moments(features)), medians)
    groups = materialize(groups.filter(F.col("n") >= min_rows)).withColumn(
        "before", F.lit(math.inf)
    )
    identity = F.lit([float(i == j) for i, j in _lower_triangle(len(features))]).alias(
        "factor"
    )
    balls = groups.select(
        "group", F.lit("median").alias("start"), "before", "mean", identity
    )
    plain = _compute_mean_and_cholesky(
        groups.drop("mean").withColumn("start", F.lit("all")), len(features), 1.0
    )
    return balls.union(plain.select(*balls.columns))


def fit(
    rows: DataFrame, features: Sequence[str], support: float, min_rows: int
) -> DataFrame:
    """The ``mean`` and ``factor`` of every non-null ``group`` with at least ``min_rows`` rows.

    ``support`` is the share of rows that a fit rests on. The features are finite, of bounded range,
    and scaled so that a difference of 1 is immaterial: the identity is added to each covariance,
    which keeps it regular where most rows agree exactly.
    """
    size, moments = len(features), _moments(features)
    # Leaving out the tails makes even a normal group look tighter than it is, by this factor.
    inflation = support / chi_square_cdf(chi_square_quantile(support, size), size + 2)
    band = F.floor(_BINS_PER_LOG_UNIT * F.log1p("squared_distance")).alias("band")
    run = Window.partitionBy(*_RUN_KEYS)
    excess = F.sum("n").over(
        window_through_current_row(run.orderBy("band"))
    ) - support * F.sum("n").over(run)
    part = F.greatest(F.least(1 - excess / F.col("n"), F.lit(1.0)), F.lit(0.0))

    by_group = SkewJoin(rows, ["group"])
    moving = _build_initial_fits(rows, features, min_rows)
    steps = []
    for _ in range(_MAX_STEPS):
        scored = with_squared_distance(by_group.join(rows, moving), features)
        bands = (
            scored.groupBy(*_RUN_KEYS, band)
            .agg(*_sums(moments))
            .withColumn("part", part)
        )
        nearest = bands.groupBy(*_RUN_KEYS).agg(
            *_sums({name: f"part * {name}" for name in moments})
        )
        steps.append(materialize(_compute_mean_and_cholesky(nearest, size, inflation)))
        falling = steps[-1].filter(
            F.col("before") - F.col("log_determinant") >= _CONVERGENCE_TOLERANCE
        )
        moving = falling.drop("before").withColumnRenamed("log_determinant", "before")
        if moving.isEmpty():
            break
    best = F.min_by(
        F.struct("mean", "factor"), F.struct("log_determinant", "start", "before")
    )
    fits = reduce(DataFrame.union, steps).groupBy("group").agg(best.alias("best"))
    return materialize(fits.select("group", "best.*"))
