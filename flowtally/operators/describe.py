"""Descriptive statistics with exact quartiles, for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module
instead counts the values, ranks them in parallel, and looks up each quartile by rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.operators.ordered import add_running_aggregates
from flowtally.operators.skew import SkewJoin
from flowtally.plans.scratch import materialize, with_size_estimate

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _quantile(probability: float) -> Column:
    """Return the linearly interpolated value at zero-based rank ``probability * (n - 1)``."""
    rank = probability * (F.col("samples") - 1)
    lower, upper = (
        F.min(F.when(F.col("up_to_value") > index, F.col("value")))
        for index in (F.floor(rank), F.ceil(rank))
    )
    return lower + (upper - lower) * F.first(rank - F.floor(rank))


def describe(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of ``value`` per ``by`` group."""
    value, frequency = F.col("value"), F.col("times")
    histogram = materialize(df.groupBy(*by, "value").agg(F.count("*").alias("times")))
    group_stats = histogram.groupBy(*by).agg(
        F.sum(frequency).alias("samples"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
    )
    ranked = add_running_aggregates(
        histogram, ["value"], by, sums={"up_to_value": frequency}
    )
    sum_squared_deviations = F.sum(frequency * F.pow(value - F.col("mean"), 2))
    return (
        SkewJoin(histogram, by)
        .join(ranked, with_size_estimate(group_stats))
        .groupBy(*by)
        .agg(
            F.sum(frequency).alias("samples"),
            F.first("mean").alias("mean_value"),
            F.sqrt(F.try_divide(sum_squared_deviations, F.sum(frequency) - 1)).alias(
                "std_value"
            ),
            F.min(value).alias("min_value"),
            *[
                _quantile(probability).alias(name)
                for name, probability in _QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )
