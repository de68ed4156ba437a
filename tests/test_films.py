import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from flowtally.films import friends, movies, queries, ratings
from flowtally.films.graph import (
    ACTED_IN,
    FRIENDS,
    VIEWED,
    FilmGraph,
    load_graph,
    open_graph,
)
from flowtally.sources.tables import SCHEMAS, read_table
from tests.brute_force import components_of
from tests.support import assert_rows, get_test_data_dir, create_dataframe, rows

NODES = [
    ("u1", "User", "Ada"),
    ("u2", "User", "Ben"),
    ("u3", "User", "Cy"),
    ("u4", "User", "Cy"),
    ("u5", "User", "Cy"),
    ("u6", "User", "Ada"),
    ("m1", "Movie", "Tides"),
    ("m2", "Movie", "Embers"),
    ("m3", "Movie", None),
    ("m4", "Movie", "Unseen"),
    ("a1", "Actor", "Ada"),
]
LINKS = [
    ("u1", "u2", FRIENDS),
    ("u3", "u2", FRIENDS),
    ("u3", "u4", FRIENDS),
    ("u1", "m1", VIEWED),
    ("u1", "m2", VIEWED),
    ("u3", "m1", VIEWED),
    ("u3", "m2", VIEWED),
    ("a1", "m2", ACTED_IN),
    ("a1", "m3", ACTED_IN),
    ("u4", "m3", VIEWED),
    ("m3", "u6", VIEWED),
    ("gone", "m3", VIEWED),
    ("u5", None, VIEWED),
]


@pytest.fixture(scope="module")
def graph(spark):
    links = [(edge_id, *link) for edge_id, link in enumerate(LINKS)]
    return FilmGraph(
        create_dataframe(spark, NODES, SCHEMAS["film_nodes"]),
        create_dataframe(spark, links, SCHEMAS["film_links"]),
    )


def test_load_graph_is_idempotent_and_rejects_dangling_links(
    spark, graph, tmp_path, no_broadcast
):
    load_graph(graph, str(tmp_path))
    link_statuses = load_graph(graph, str(tmp_path))
    assert_rows(
        link_statuses.filter("status = 'rejected'").select("edge_id"), [(11,), (12,)]
    )
    stored_graph = open_graph(spark, str(tmp_path))
    assert_rows(stored_graph.nodes, rows(graph.nodes))
    assert_rows(stored_graph.links, rows(graph.links.filter("edge_id < 11")))


def test_friend_paths_are_sorted_by_length_up_to_max_depth(graph):
    paths = friends.find_friend_paths(graph, "Ada", max_depth=3).select(
        "connected_id", "degrees_away"
    )
    assert rows(paths) == [("u2", 1), ("u3", 2), ("u4", 3)]


def test_movies_rank_by_link_count_then_title_nulls_last(graph):
    assert_rows(
        movies.most_connected(graph, k=4),
        [
            (1, "m2", "Embers", 2, 1, 3),
            (2, "m1", "Tides", 2, 0, 2),
            (3, "m3", None, 1, 1, 2),
            (4, "m4", "Unseen", 0, 0, 0),
        ],
    )


def test_shortest_paths_cover_all_connected_pairs_for_duplicate_names(graph):
    assert_rows(
        movies.find_shortest_paths(graph, "Ada", "Cy").drop("node_ids"),
        [
            ("u1", "u3", 2, ["User: Ada", "Movie: Tides", "User: Cy"]),
            (
                "u1",
                "u4",
                4,
                ["User: Ada", "Movie: Embers", "Actor: Ada", None, "User: Cy"],
            ),
            (
                "u6",
                "u3",
                4,
                ["User: Ada", None, "Actor: Ada", "Movie: Embers", "User: Cy"],
            ),
            ("u6", "u4", 2, ["User: Ada", None, "User: Cy"]),
        ],
    )


def test_paths_keep_direction_when_end_name_matches_fewer_nodes(graph):
    assert_rows(
        movies.find_shortest_paths(graph, "Cy", "Ben", [FRIENDS]).drop(
            "connection_path"
        ),
        [("u3", "u2", 1, ["u3", "u2"]), ("u4", "u2", 2, ["u4", "u3", "u2"])],
    )


def test_unknown_name_returns_no_rows(graph):
    assert_rows(movies.compute_hop_distances(graph, "ada"), [])
    assert_rows(movies.find_shortest_paths(graph, "Ada", "Nobody"), [])


def test_friend_circles_match_reference(spark, odd_tables):
    labels = dict(
        rows(read_table(spark, odd_tables, "film_nodes").select("node_id", "label"))
    )
    links = [
        (src, dst)
        for _, src, dst, rel_type, _ in rows(
            read_table(spark, odd_tables, "film_links")
        )
        if rel_type == FRIENDS and src in labels and dst in labels
    ]
    circles = [
        [node for node in component if labels[node] == "User"]
        for component in components_of(links + [(node, node) for node in labels])
    ]
    expected = [
        (user, min(circle), len(circle)) for circle in circles for user in circle
    ]
    assert_rows(queries.friend_circles(spark, odd_tables), expected)


def test_predictions_beat_mean_baseline_without_holdout_leakage(spark):
    links = read_table(spark, get_test_data_dir("sf0.01"), "film_links")
    train_mean = fmean(
        row[3] for row in rows(ratings.get_rated_views(links)) if row[0] % 5
    )
    predictions = rows(
        queries.movie_rating_prediction(spark, get_test_data_dir("sf0.01"))
    )
    rmse = math.sqrt(
        fmean((rating - prediction) ** 2 for *_, rating, prediction in predictions)
    )
    baseline_rmse = math.sqrt(
        fmean((rating - train_mean) ** 2 for *_, rating, _ in predictions)
    )
    assert len(predictions) > 500 and rmse < 0.75 * baseline_rmse
    assert all(1 <= prediction <= 5 for *_, prediction in predictions)

    inverted_rating = F.when(F.col("edge_id") % 5 == 0, 6 - F.col("rating")).otherwise(
        F.col("rating")
    )
    assert_rows(
        ratings.predict_holdout_ratings(links.withColumn("rating", inverted_rating)),
        [(*view, 6 - rating, prediction) for *view, rating, prediction in predictions],
    )


def test_prediction_defaults_to_scale_midpoint_without_training_data(spark):
    records = [
        (-5, "u", "m", VIEWED, 5),
        (1, "u", "m", VIEWED, 9),
        (2, None, "m", VIEWED, 1),
    ]
    links = create_dataframe(spark, records, SCHEMAS["film_links"])
    assert_rows(ratings.predict_holdout_ratings(links), [(-5, "u", "m", 5, 3.0)])
