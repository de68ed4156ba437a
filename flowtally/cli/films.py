"""Load and query the graph of users, movies and actors."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.films import friends, movies
from flowtally.films.graph import FilmGraph, load_graph, open_graph


def load(spark: SparkSession, nodes: str, links: str, *, graph: str) -> DataFrame:
    """Load Parquet node and link tables as a graph, quarantining links with a missing endpoint."""
    validated_links_df = load_graph(
        FilmGraph(spark.read.parquet(nodes), spark.read.parquet(links)), graph
    )
    return validated_links_df.groupBy("rel_type", "status").count()


def friend_paths(
    spark: SparkSession, graph: str, name: str, max_depth: int = 2
) -> DataFrame:
    """List the friendship paths starting from users with the given name."""
    return friends.find_friend_paths(open_graph(spark, graph), name, max_depth)


def most_connected(spark: SparkSession, graph: str, top: int = 3) -> DataFrame:
    """List the movies with the most incoming links."""
    return movies.most_connected(open_graph(spark, graph), top)


def shortest_path(
    spark: SparkSession,
    graph: str,
    start_name: str,
    end_name: str,
    rel_types: tuple[str, ...] = movies.MOVIE_LINKS,
) -> DataFrame:
    """Find a shortest path between users with the given start and end names."""
    return movies.find_shortest_paths(
        open_graph(spark, graph), start_name, end_name, rel_types
    )
