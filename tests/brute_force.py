"""Sequential reference implementations of the graph algorithms, for small inputs."""

from collections import defaultdict
from collections.abc import Iterable


def build_adjacency(edges: Iterable[tuple]) -> dict:
    """Map each node to its neighbours, treating edges as undirected."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def shortest_distances(start, adjacency: dict) -> dict:
    """Return the distance to every node reachable from ``start``, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def components_of(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components as sets of nodes."""
    adjacency = build_adjacency(edges)
    components = set()
    unvisited = set(adjacency)
    while unvisited:
        component = frozenset(shortest_distances(unvisited.pop(), adjacency))
        components.add(component)
        unvisited -= component
    return components
