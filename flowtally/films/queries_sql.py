"""DuckDB reference SQL for the queries in :mod:`flowtally.films.queries`."""

FILM_GRAPH_LOAD = """
SELECT edge_id, rel_type, src, dst, rating, s.label AS src_label, d.label AS dst_label,
       CASE WHEN s.node_id IS NULL OR d.node_id IS NULL THEN 'rejected' ELSE 'loaded' END AS status
FROM film_links
LEFT JOIN film_nodes s ON s.node_id = src
LEFT JOIN film_nodes d ON d.node_id = dst
"""


def _undirected_edges_sql(rel_types: str) -> str:
    links = f"({FILM_GRAPH_LOAD}) WHERE status = 'loaded' AND rel_type IN ({rel_types})"
    return f"""
    SELECT edge_id, src AS node, dst AS neighbour FROM {links}
    UNION SELECT edge_id, dst, src FROM {links}
    """


UNDIRECTED_FRIENDSHIPS = _undirected_edges_sql("'IS_FRIENDS_WITH'")

FRIEND_PATHS = f"""
WITH steps AS ({UNDIRECTED_FRIENDSHIPS}),
first_steps AS (
    SELECT steps.*, name FROM steps JOIN film_nodes ON node = node_id
    WHERE label = 'User' AND name = 'Alice'
),
paths AS (
    SELECT node AS start_id, edge_id AS first_edge_id, edge_id AS last_edge_id,
           name AS starting_user, neighbour AS connected_id, 1 AS degrees_away
    FROM first_steps
    UNION ALL
    SELECT a.node, a.edge_id, b.edge_id, a.name, b.neighbour, 2
    FROM first_steps a JOIN steps b ON b.node = a.neighbour AND b.edge_id <> a.edge_id
)
SELECT paths.* EXCLUDE (degrees_away), name AS connected_user, degrees_away
FROM paths JOIN film_nodes ON node_id = connected_id
WHERE label = 'User' AND connected_id <> start_id
ORDER BY degrees_away
"""

FRIEND_REACH_ALL_USERS = f"""
WITH steps AS ({UNDIRECTED_FRIENDSHIPS}),
users AS (SELECT node_id FROM film_nodes WHERE label = 'User'),
distances AS (
    SELECT node, neighbour, min(hops) AS hops
    FROM (
        SELECT node, neighbour, 1 AS hops FROM steps
        UNION ALL SELECT a.node, b.neighbour, 2 FROM steps a JOIN steps b ON b.node = a.neighbour
    )
    WHERE node <> neighbour AND neighbour IN (SELECT node_id FROM users) GROUP BY ALL
)
SELECT node_id AS user_id, count(*) FILTER (hops = 1) AS friends,
       count(*) FILTER (hops = 2) AS friends_of_friends
FROM users LEFT JOIN distances ON node = node_id GROUP BY node_id
"""

MOST_CONNECTED_MOVIES = f"""
SELECT (row_number() OVER (ORDER BY total_connections DESC, title NULLS LAST, movie_id))::INT
           AS position, *
FROM (
    SELECT node_id AS movie_id, name AS title,
           count(*) FILTER (rel_type = 'VIEWED') AS users_watched,
           count(*) FILTER (rel_type = 'ACTED_IN') AS actors, count(edge_id) AS total_connections
    FROM film_nodes LEFT JOIN ({FILM_GRAPH_LOAD}) ON dst = node_id AND status = 'loaded'
    WHERE label = 'Movie' GROUP BY ALL
) QUALIFY position <= 3
"""

_MOVIE_EDGES = _undirected_edges_sql("'VIEWED', 'ACTED_IN'")

_PATHS_FROM_BOB = f"""
WITH RECURSIVE steps AS ({_MOVIE_EDGES}),
reached(start_id, node_id, path) USING KEY (start_id, node_id) AS (
    SELECT node_id, node_id, [node_id] FROM film_nodes WHERE label = 'User' AND name = 'Bob'
    UNION ALL
    SELECT r.start_id, neighbour, min(list_append(r.path, neighbour))
    FROM reached r JOIN steps ON node = r.node_id
    ANTI JOIN recurring.reached seen ON seen.start_id = r.start_id AND seen.node_id = neighbour
    GROUP BY r.start_id, neighbour
)
SELECT * FROM reached JOIN film_nodes USING (node_id)
"""

MOVIE_HOP_DISTANCES = f"""
SELECT node_id, label, min(len(path) - 1)::INT AS hops FROM ({_PATHS_FROM_BOB}) GROUP BY ALL
"""

SHORTEST_MOVIE_PATH = f"""
SELECT start_id, end_id, (len(path) - 1)::INT AS hop_count, path AS node_ids,
       list(CASE WHEN label IN ('User', 'Movie', 'Actor') THEN label || ': ' || name ELSE label END
            ORDER BY list_position(path, node_id)) AS connection_path
FROM (
    SELECT start_id, p.node_id AS end_id, path, unnest(path) AS node_id
    FROM ({_PATHS_FROM_BOB}) p WHERE label = 'User' AND name = 'Dave'
) JOIN film_nodes USING (node_id)
GROUP BY start_id, end_id, path
"""
