"""Queries over the ``film_nodes`` and ``film_links`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.films import friends, movies, ratings, recommendations
from flowtally.films.graph import FilmGraph, load_graph
from flowtally.plans.scratch import create_scratch_folder
from flowtally.sources.tables import read_table


def _read_graph(spark: SparkSession, data_dir: str) -> FilmGraph:
    return FilmGraph(
        read_table(spark, data_dir, "film_nodes"),
        read_table(spark, data_dir, "film_links"),
    )


def film_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph and return each link with its endpoint labels and load status."""
    return load_graph(
        _read_graph(spark, data_dir), create_scratch_folder(spark, "film-graph").path
    )


def undirected_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship edge in both directions."""
    return friends.get_undirected_friendships(_read_graph(spark, data_dir))


def friend_paths(
    spark: SparkSession, data_dir: str, name: str = "Alice", max_depth: int = 2
) -> DataFrame:
    """Find the friendship paths of up to ``max_depth`` hops from a named user."""
    return friends.find_friend_paths(_read_graph(spark, data_dir), name, max_depth)


def friend_reach_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users one and two friendship hops away from each user."""
    return friends.compute_friend_reach(_read_graph(spark, data_dir))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component in the friendship graph."""
    return friends.find_friend_components(_read_graph(spark, data_dir))


def friend_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unseen movies per user, ranked by how many friends viewed them."""
    return recommendations.recommend_from_friends(_read_graph(spark, data_dir))


def most_connected_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies by in-degree."""
    return movies.most_connected(_read_graph(spark, data_dir))


def shortest_movie_path(
    spark: SparkSession,
    data_dir: str,
    start_name: str = "Bob",
    end_name: str = "Dave",
    rel_types: tuple[str, ...] = movies.MOVIE_LINKS,
) -> DataFrame:
    """Find a shortest path through movies between the users with the given names."""
    return movies.find_shortest_paths(
        _read_graph(spark, data_dir), start_name, end_name, rel_types
    )


def movie_hop_distances(
    spark: SparkSession, data_dir: str, name: str = "Bob"
) -> DataFrame:
    """Return the hop distance from a named user to each node reachable through movies."""
    return movies.compute_hop_distances(_read_graph(spark, data_dir), name)


def movie_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for a 20% holdout set with a model trained on the rest."""
    return ratings.predict_holdout_ratings(read_table(spark, data_dir, "film_links"))
