"""Movie recommendations for each user, based on their friends' viewing history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.films.graph import (
    FRIENDS,
    MOVIE,
    USER,
    VIEWED,
    FilmGraph,
    join_endpoints,
)
from flowtally.operators.ranking import top
from flowtally.operators.skew import SkewJoin, lookup
from flowtally.operators.traversal import to_bidirectional_edges
from flowtally.plans.scratch import materialize


def recommend_from_friends(graph: FilmGraph, k: int = 3) -> DataFrame:
    """Return each user's top ``k`` unseen movies, ranked by friend count, then average rating.

    Each friend who viewed a movie counts once, using their highest valid rating (1 to 5), if any.
    """
    users = graph.labelled(USER).select("node_id")
    movies = graph.labelled(MOVIE).select(F.col("node_id").alias("movie_id"), "name")
    friendships = join_endpoints(
        graph.links.filter(F.col("rel_type") == FRIENDS), users, "semi"
    )
    friends = materialize(
        to_bidirectional_edges(friendships).filter("node != neighbour").distinct()
    )

    valid_rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    views = materialize(
        graph.links.filter(F.col("rel_type") == VIEWED)
        .select(
            F.col("src").alias("neighbour"), F.col("dst").alias("movie_id"), "rating"
        )
        .transform(lookup, movies.drop("name"), ["movie_id"], "semi")
        .groupBy("neighbour", "movie_id")
        .agg(F.max(valid_rating).alias("rating"))
    )
    candidates = (
        lookup(friends, views, ["neighbour"])
        .groupBy(F.col("node").alias("user_id"), "movie_id")
        .agg(F.count("*").alias("friends_viewed"), F.avg("rating").alias("avg_rating"))
        .join(
            views.withColumnRenamed("neighbour", "user_id"),
            ["user_id", "movie_id"],
            "anti",
        )
    )
    order_by = [F.desc("friends_viewed"), F.desc_nulls_last("avg_rating"), "movie_id"]
    top_k = SkewJoin(views, ["movie_id"]).join(
        top(candidates, k, order_by, by=["user_id"]), movies
    )
    title = F.col("name").alias("title")
    return top_k.select(
        "user_id", "position", "movie_id", title, "friends_viewed", "avg_rating"
    )
