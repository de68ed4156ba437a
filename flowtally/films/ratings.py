"""Movie rating prediction with a baseline bias model.

A rating is modelled as the global mean plus a movie bias and a user bias. The biases are fitted
by alternating regularised least squares, which needs only per-user and per-movie sums, so
popular movies do not become a bottleneck.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.films.graph import VIEWED
from flowtally.functions.numbers import or_zero
from flowtally.operators.skew import SkewJoin
from flowtally.plans.scratch import materialize

LOWEST, HIGHEST = 1, 5
HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class RatingModel:
    """Global mean rating and the bias (``offset``) of each known user and movie."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def predict(self, views: DataFrame) -> DataFrame:
        """Add ``predicted_rating``. Unknown users and movies have zero bias."""
        predictions = views.withColumn("predicted_rating", F.lit(self.mean))
        estimate = F.col("predicted_rating")
        for join_key, biases in (("user_id", self.users), ("movie_id", self.movies)):
            predictions = (
                SkewJoin(views, [join_key])
                .join(predictions, biases, "left")
                .withColumn("predicted_rating", estimate + or_zero("offset"))
                .drop("offset")
            )
        clamped_rating = F.least(F.greatest(estimate, F.lit(LOWEST)), F.lit(HIGHEST))
        return predictions.select(
            *views.columns, clamped_rating.alias("predicted_rating")
        )


def get_rated_views(links: DataFrame) -> DataFrame:
    """Return ``edge_id, user_id, movie_id, rating`` for views with a valid rating."""
    return (
        links.filter(
            (F.col("rel_type") == VIEWED) & F.col("rating").between(LOWEST, HIGHEST)
        )
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(
            "edge_id",
            F.col("src").alias("user_id"),
            F.col("dst").alias("movie_id"),
            "rating",
        )
    )


def fit(views: DataFrame, iterations: int = 2, shrinkage: float = 2.0) -> RatingModel:
    """Fit the model. ``shrinkage`` is a pseudo-count that regularises each bias toward 0."""
    if iterations < 1:
        raise ValueError("at least one sweep is needed")
    mean = views.agg(F.avg("rating")).first()[0] or (LOWEST + HIGHEST) / 2
    views = views.select("user_id", "movie_id", "rating")
    user_join = SkewJoin(views, ["user_id"])
    movie_join = SkewJoin(views, ["movie_id"])

    def fit_biases(views_with_bias: DataFrame, key: str) -> DataFrame:
        residual_sum = F.sum(F.col("rating") - mean - F.col("offset"))
        bias = residual_sum / (F.count("*") + shrinkage)
        return materialize(views_with_bias.groupBy(key).agg(bias.alias("offset")))

    views_with_bias = views.withColumn("offset", F.lit(0.0))
    for _ in range(iterations):
        movie_biases = fit_biases(views_with_bias, "movie_id")
        user_biases = fit_biases(movie_join.join(views, movie_biases), "user_id")
        views_with_bias = user_join.join(views, user_biases)
    return RatingModel(mean, user_biases, movie_biases)


def predict_holdout_ratings(links: DataFrame) -> DataFrame:
    """Train on 80% of the rated views and predict ratings for the 20% holdout set."""
    views = get_rated_views(links)
    is_holdout = F.col("edge_id") % HOLD_OUT_EVERY == 0
    return fit(views.filter(~is_holdout)).predict(views.filter(is_holdout))
