"""Construction and search of a flat proximity graph over one shard's unit vectors.

Based on Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a
Single Node" (NeurIPS 2019). A graph is a matrix with one row of neighbour indices per point, padded
with the point's own index. All queries advance in lockstep, so each hop is one array operation.
"""

import numpy as np

from isotherm.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from isotherm.llm.vectors import spherical_kmeans

NUM_ENTRY_POINTS = 8

# An edge is pruned if an already selected neighbour is this many times closer to its target.
PRUNE_ALPHA = 1.2


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the indices of the points nearest each k-means centroid, used as search entry points."""
    return np.unique(
        (spherical_kmeans(points, NUM_ENTRY_POINTS) @ points.T).argmax(axis=1)
    )


def build_graph(points: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Refine a random graph in two passes of greedy search, pruning and adding reverse edges."""
    num_nodes = len(points)
    graph = np.random.default_rng(num_nodes).integers(
        num_nodes, size=(num_nodes, degree)
    )
    entry_points = np.column_stack(
        [np.tile(find_medoids(points), (num_nodes, 1)), np.arange(num_nodes)]
    )
    for alpha in (1.0, PRUNE_ALPHA):
        visited = greedy_search(points, graph, points, entry_points, beam_width)
        graph = robust_prune(points, np.hstack([visited, graph]), degree, alpha)
        reverse_graph = from_edges(
            num_nodes, graph.T.ravel(), np.tile(np.arange(num_nodes), graph.shape[1])
        )
        graph = robust_prune(
            points, np.hstack([graph, reverse_graph[:, :degree]]), degree, alpha
        )
    return graph


def from_edges(num_nodes: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Build a graph from an edge list, preserving the order of each node's edges."""
    edge_idx = np.flatnonzero(sources != targets)
    edge_idx = edge_idx[sources[edge_idx].argsort(kind="stable")]
    _, degrees = find_runs(sources[edge_idx])
    graph = np.tile(np.arange(num_nodes)[:, None], degrees.max(initial=1))
    graph[sources[edge_idx], concat_ranges(np.zeros_like(degrees), degrees)] = targets[
        edge_idx
    ]
    return graph


def robust_prune(
    points: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select each point's neighbours nearest first, pruning candidates close to a selected one."""
    row_idx = np.arange(len(points))[:, None]
    candidates = np.sort(candidates, axis=1)
    distances = 1 - np.einsum("ncd,nd->nc", points[candidates], points)
    distances[(candidates == row_idx) | (np.diff(candidates, prepend=-1) == 0)] = np.inf
    order = distances.argsort(axis=1)
    candidates = candidates[row_idx, order]
    distances = distances[row_idx, order]
    vectors = points[candidates]
    # Cosine distance is half the squared Euclidean distance for unit vectors, so square alpha too.
    occludes = (
        alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1)) <= distances[:, None, :]
    )
    is_selected = np.isfinite(distances)
    for i in range(candidates.shape[1]):
        is_selected[:, i + 1 :] &= ~(occludes[:, i, i + 1 :] & is_selected[:, i, None])
    top_idx = (~is_selected).argsort(axis=1, kind="stable")[:, :degree]
    return np.where(
        is_selected[row_idx, top_idx], candidates[row_idx, top_idx], row_idx
    )


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the nodes each query expands, stopping once its `beam_width` best are all expanded."""
    visited = np.zeros((len(queries), len(points)), bool)
    active = np.arange(len(queries))
    candidates = np.zeros((len(queries), beam_width), int)
    scores = np.full(candidates.shape, -np.inf, np.float32)
    is_pending = np.zeros(candidates.shape, bool)
    frontier, expanded = entry_points, []
    while len(active):
        is_new = ~visited[active[:, None], frontier]
        query_idx = active.repeat(is_new.sum(axis=1))
        node_idx = frontier[is_new]
        visited[query_idx, node_idx] = True
        frontier_scores = np.full(frontier.shape, -np.inf, np.float32)
        frontier_scores[is_new] = paired_cosines(queries, query_idx, points, node_idx)

        merged = map(
            np.hstack,
            [(candidates, frontier), (scores, frontier_scores), (is_pending, is_new)],
        )
        candidates, scores, is_pending = merged
        top_idx = scores.argpartition(-beam_width, axis=1)[:, -beam_width:]
        top_idx += np.arange(len(active))[:, None] * candidates.shape[1]
        has_pending = is_pending.take(top_idx).any(axis=1)
        active = active[has_pending]
        top_idx = top_idx[has_pending]
        candidates = candidates.take(top_idx)
        scores = scores.take(top_idx)
        is_pending = is_pending.take(top_idx)

        next_idx = np.arange(len(active)), np.where(is_pending, scores, -np.inf).argmax(
            axis=1
        )
        is_pending[next_idx], frontier = False, graph[candidates[next_idx]]
        expanded.append(entry_points[:, 0].copy())
        expanded[-1][active] = candidates[next_idx]
    return np.column_stack(expanded)


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a (query, point) mask of the points found with similarity of at least `min_cosine`.

    A greedy search finds the initial candidates. Every point in range is then expanded along both
    incoming and outgoing edges, with no limit, so a dense cluster is found in full regardless of
    the beam width.
    """
    sources = np.arange(len(points)).repeat(graph.shape[1])
    targets = graph.ravel()
    sources, targets = np.append(sources, targets), np.append(targets, sources)
    edge_keys = np.unique((sources * len(points) + targets)[sources != targets])
    degrees = np.bincount(edge_keys // len(points), minlength=len(points))
    offsets = lengths_to_offsets(degrees)
    targets = edge_keys % len(points)

    visited, is_match, reached = np.zeros((3, len(queries), len(points)), bool)
    np.put_along_axis(
        reached,
        greedy_search(points, graph, queries, entry_points, beam_width),
        True,
        axis=1,
    )
    while len(frontier := np.flatnonzero(reached & ~visited)):
        visited |= reached
        query_idx, node_idx = np.divmod(frontier, len(points))
        in_range = paired_cosines(queries, query_idx, points, node_idx) >= min_cosine
        query_idx = query_idx[in_range]
        node_idx = node_idx[in_range]
        is_match[query_idx, node_idx] = True
        for chunk in slice_by_size(degrees[node_idx], 2**18):
            neighbours = targets[
                concat_ranges(offsets[node_idx[chunk]], degrees[node_idx[chunk]])
            ]
            reached.put(
                (query_idx[chunk] * len(points)).repeat(degrees[node_idx[chunk]])
                + neighbours,
                True,
            )
    return is_match


def paired_cosines(
    a: np.ndarray, rows_a: np.ndarray, b: np.ndarray, rows_b: np.ndarray
) -> np.ndarray:
    """Compute inner products of paired rows, in chunks small enough to fit in the CPU cache."""
    products = np.empty(len(rows_a), a.dtype)
    for start in range(0, len(products), 1024):
        chunk = slice(start, start + 1024)
        products[chunk] = np.einsum(
            "nd,nd->n", a.take(rows_a[chunk], 0), b.take(rows_b[chunk], 0)
        )
    return products
