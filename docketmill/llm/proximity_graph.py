"""A flat proximity graph with robust pruning over one shard of unit vectors (Subramanya et al., 2019).

The graph is an adjacency array with one row of neighbours per point, padded with -1. Queries are searched in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_QUERIES_PER_BATCH = 256
_FLOATS_PER_BATCH = 1 << 21


def medoid(points: np.ndarray) -> int:
    return int((points @ points.mean(axis=0)).argmax())


def _batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    dots = np.empty(len(left_idx), left.dtype)
    for batch in _batch_slices(len(dots), max(1, _FLOATS_PER_BATCH // left.shape[1])):
        dots[batch] = np.einsum(
            "pd,pd->p", left[left_idx[batch]], right[right_idx[batch]]
        )
    return dots


def _squared_distances(
    queries: np.ndarray, points: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return squared distances from each query to the points in its row of ``indices``, with infinity for padding."""
    return np.where(
        indices >= 0,
        2 - 2 * (points[indices] @ queries[:, :, None])[:, :, 0],
        np.float32(np.inf),
    )


def _select_nearest(
    k: int, distances: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    rows = np.arange(len(distances))[:, None]
    order = distances.argsort(axis=1, kind="stable")[:, :k]
    return [array[rows, order] for array in (distances, *arrays)]


def greedy_search(
    queries: np.ndarray,
    points: np.ndarray,
    graph: np.ndarray,
    starts: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a best-first beam search from ``starts`` and return the points expanded for each query.

    A query finishes once its ``beam_width`` nearest candidates have all been expanded.
    """
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    active, candidates, visited = np.arange(len(queries)), starts, []
    beam, is_open = np.empty((len(queries), 0), int), np.empty((len(queries), 0), bool)
    distances = np.empty((len(queries), 0), np.float32)
    while len(active):
        candidates = np.where(seen[active[:, None], candidates], -1, candidates)
        seen[active[:, None], candidates] = True
        distances, beam, is_open = _select_nearest(
            beam_width,
            np.hstack(
                [distances, _squared_distances(queries[active], points, candidates)]
            ),
            np.hstack([beam, candidates]),
            np.hstack([is_open, candidates >= 0]),
        )
        is_active = is_open.any(axis=1)
        active, distances, beam, is_open = (
            array[is_active] for array in (active, distances, beam, is_open)
        )
        best = np.arange(len(active)), is_open.argmax(axis=1)
        is_open[best] = False
        visited.append(np.full(len(queries), -1))
        visited[-1][active] = beam[best]
        candidates = graph[beam[best]]
    return np.column_stack(visited)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its ``candidates``, nearest first.

    A candidate is pruned if it is at least ``alpha`` times closer to a selected neighbour than to the node. The first
    pass uses no slack, to preserve long-range edges that a dense cluster would otherwise displace.
    """
    candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    dists, candidates = _select_nearest(
        candidates.shape[1],
        _squared_distances(points[nodes], points, candidates),
        candidates,
    )
    vectors = points[candidates]
    rows = np.arange(len(nodes))
    pairwise_dists = 2 - 2 * vectors @ vectors.transpose(0, 2, 1)
    selected = np.full((len(nodes), degree), -1)
    num_selected = np.zeros(len(nodes), int)
    is_available = candidates >= 0
    dist_to_selected = np.full_like(dists, np.inf)
    for slack in (1.0, alpha**2):
        while (
            eligible := is_available
            & (slack * dist_to_selected > dists)
            & (num_selected < degree)[:, None]
        ).any():
            active = rows[eligible.any(axis=1)]
            nearest = eligible[active].argmax(axis=1)
            selected[active, num_selected[active]], is_available[active, nearest] = (
                candidates[active, nearest],
                False,
            )
            dist_to_selected[active] = np.minimum(
                dist_to_selected[active], pairwise_dists[active, nearest]
            )
            num_selected[active] += 1
    return selected


def build_adjacency(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build an adjacency array from an edge list, preserving edge order within each row."""
    order = sources.argsort(kind="stable")
    sources, targets = sources[order], targets[order]
    positions = np.arange(len(sources)) - sources.searchsorted(sources)
    graph = np.full((num_nodes, positions.max(initial=0) + 1), -1)
    graph[sources, positions] = targets
    return graph


def _edge_list(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(graph >= 0)[0], graph[graph >= 0]


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a proximity graph by refining a random graph in two passes.

    Each pass searches for every point, prunes the visited nodes into edges, then adds reverse edges and prunes again.
    """
    nodes = np.arange(len(points))
    graph = np.random.default_rng(0).permutation(nodes)[
        (nodes[:, None] + nodes[:degree]) % len(points)
    ]
    starts = np.column_stack([np.full(len(points), medoid(points)), nodes])
    for _ in range(2):
        for batch in _batch_slices(len(points), _QUERIES_PER_BATCH):
            visited = greedy_search(
                points[batch], points, graph, starts[batch], beam_width
            )
            graph[batch] = robust_prune(
                points,
                nodes[batch],
                np.hstack([visited, graph[batch]]),
                graph.shape[1],
                alpha,
            )
        sources, targets = _edge_list(graph)
        shortest_first = np.argsort(
            -paired_dot_products(points, sources, points, targets), kind="stable"
        )
        reverse_graph = build_adjacency(
            len(points), targets[shortest_first], sources[shortest_first]
        )
        candidates = np.hstack([graph, reverse_graph[:, :degree]])
        for batch in _batch_slices(len(points), _QUERIES_PER_BATCH):
            graph[batch] = robust_prune(
                points, nodes[batch], candidates[batch], graph.shape[1], alpha
            )
    return graph


def range_search(
    queries: np.ndarray,
    points: np.ndarray,
    graph: np.ndarray,
    starts: np.ndarray,
    beam_width: int,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(query, point)`` indices with cosine similarity of at least ``min_cosine``, up to rounding.

    A greedy search finds initial matches for each query. Every match is then expanded breadth-first along edges in
    both directions, so the beam width does not limit the number of results.
    """
    adjacency = np.zeros((len(points), len(points)), np.float32)
    sources, targets = _edge_list(graph)
    adjacency[sources, targets] = adjacency[targets, sources] = 1
    for batch in _batch_slices(len(queries), _QUERIES_PER_BATCH):
        batch_queries = queries[batch]
        seen = np.zeros((len(batch_queries), len(points)), bool)
        seen[
            _edge_list(
                greedy_search(batch_queries, points, graph, starts[batch], beam_width)
            )
        ] = True
        query, point = np.nonzero(seen)
        while (
            in_range := paired_dot_products(batch_queries, query, points, point)
            >= min_cosine
        ).any():
            yield query[in_range] + batch.start, point[in_range]
            (active, row), (matches, column) = (
                np.unique(idx[in_range], return_inverse=True) for idx in (query, point)
            )
            frontier = np.zeros((len(active), len(matches)), np.float32)
            frontier[row, column] = 1
            row, point = np.nonzero((frontier @ adjacency[matches] > 0) & ~seen[active])
            query = active[row]
            seen[query, point] = True
