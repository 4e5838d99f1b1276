"""A kd-tree whose top levels partition points across tasks and whose subtrees are searched locally."""

from collections.abc import Iterator

import numpy as np

LEAF_SIZE = 64
_MAX_BATCH_SIZE = 2048


class KdPartitioner:
    """The top `depth` levels, fitted on a sample. Node `n` has children `2n` and `2n + 1`."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axes = np.zeros(2**depth, int)
        self.limits = np.zeros(2**depth)
        node_points = {1: sample}
        for node in range(1, 2**depth):
            if len(points := node_points.pop(node)):
                self.axes[node] = np.ptp(points, axis=0).argmax()
                self.limits[node] = np.median(points[:, self.axes[node]])
            is_right = points[:, self.axes[node]] > self.limits[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axes[node]] > self.limits[node]
            )
        return node - 2**self.depth


class KdTree:
    """An in-memory kd-tree, split at the median of the widest axis until leaves fit `LEAF_SIZE`."""

    def __init__(self, points: np.ndarray):
        leaves = list(_split(points, np.arange(len(points))))
        self.lows = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self.highs = np.array([points[leaf].max(axis=0) for leaf in leaves])
        self.rows = np.full((len(leaves), max(map(len, leaves))), -1)
        for i, leaf in enumerate(leaves):
            self.rows[i, : len(leaf)] = leaf
        self.points = np.ascontiguousarray(points[self.rows].transpose(0, 2, 1))

    def nearest_first(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield all rows, nearest first, in growing batches, each with its max squared distance.

        Leaves are visited in order of bounding-box distance, whenever an unvisited leaf may contain
        a point of the next batch.
        """
        bounds = squared_box_distances(self.lows, self.highs, query)
        leaves = bounds.argsort()
        n_visited = 0
        batch_size = LEAF_SIZE
        rows = np.empty(0, int)
        distances = np.empty(0, self.points.dtype)
        while n_visited < len(leaves) or len(rows):
            cutoff = distances[batch_size - 1] if len(rows) >= batch_size else None
            if n_visited == len(leaves) or (
                cutoff is not None and cutoff <= bounds[leaves[n_visited]]
            ):
                yield rows[:batch_size], distances[:batch_size][-1]
                rows = rows[batch_size:]
                distances = distances[batch_size:]
                batch_size = min(2 * batch_size, _MAX_BATCH_SIZE)
                continue
            # Visit twice as many leaves as needed to reduce the number of sorts.
            to_visit = leaves[
                n_visited : 2
                * max(n_visited + 2, np.count_nonzero(bounds <= (cutoff or 0)))
            ]
            n_visited += len(to_visit)
            diffs = self.points[to_visit] - query[:, None]
            valid = self.rows[to_visit] >= 0
            rows = np.concatenate([rows, self.rows[to_visit][valid]])
            distances = np.concatenate(
                [distances, np.einsum("ldp,ldp->lp", diffs, diffs)[valid]]
            )
            order = distances.argsort()
            rows, distances = rows[order], distances[order]


def squared_box_distances(
    lows: np.ndarray, highs: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the squared distance from a point to each bounding box."""
    axis_distances = np.maximum(np.maximum(lows - point, point - highs), 0)
    return np.einsum("ld,ld->l", axis_distances, axis_distances)


def _split(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    if len(rows) <= LEAF_SIZE:
        yield rows
        return
    axis = np.ptp(points[rows], axis=0).argmax()
    mid = len(rows) // 2
    rows = rows[points[rows, axis].argpartition(mid)]
    yield from _split(points, rows[:mid])
    yield from _split(points, rows[mid:])
