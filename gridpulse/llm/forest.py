"""Random projection forest (Dasgupta and Freund 2008) for approximate nearest neighbour search within one shard."""

import heapq
import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

# Vectors sampled from a shard to calibrate the number of leaf visits, by comparing forest and brute-force search.
N_CALIBRATION_QUERIES = 64


class ProjectionForest(NamedTuple):
    """A forest of complete binary trees. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    ``planes[tree, node]`` is a unit normal followed by its negated offset. ``leaves[tree, leaf]`` holds row indices.
    """

    planes: np.ndarray
    leaves: np.ndarray

    def candidates(self, query: np.ndarray, n_visits: int) -> np.ndarray:
        """Return the distinct row indices in the first ``n_visits`` leaves visited."""
        is_candidate = np.zeros(self.leaves[0].size, bool)
        is_candidate[
            self._rows(
                list(islice(iter_leaves_best_first(self.planes, query), n_visits))
            )
        ] = True
        return np.flatnonzero(is_candidate)

    def visits_for(
        self, vectors: np.ndarray, k: int, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate the leaf visits needed to reach the target ``recall`` at ``k``, measured against brute force."""
        visit_counts = []
        for row in rng.permutation(len(vectors))[:N_CALIBRATION_QUERIES]:
            nearest = np.argsort(-(vectors @ _normalize_vector(vectors[row])))[: k + 1]
            visited_rows = self._rows(
                list(iter_leaves_best_first(self.planes, vectors[row]))
            ).ravel()
            hits = np.flatnonzero(
                np.isin(visited_rows, nearest[nearest != row], kind="table")
            )
            visit_counts.extend(
                hits[np.unique(visited_rows[hits], return_index=True)[1]]
                // self.leaves.shape[2]
                + 1
            )
        # Ensure at least one tree is visited often enough to yield more than k distinct rows.
        min_visits = len(self.leaves) * math.ceil(2 * (k + 1) / self.leaves.shape[2])
        return max(
            min_visits,
            math.ceil(np.quantile(visit_counts, recall)) if visit_counts else 0,
        )

    def _rows(self, leaf_indices: list[int]) -> np.ndarray:
        return self.leaves.reshape(-1, self.leaves.shape[2])[leaf_indices]


def iter_leaves_best_first(planes: np.ndarray, query: np.ndarray) -> Iterator[int]:
    """Yield leaf indices, numbered consecutively across all trees, in best-first order.

    A single priority queue holds the unexplored branches of all trees, keyed by how far the query lies outside them.
    """
    n_trees, n_leaves, _ = planes.shape
    get_margin = (
        planes.reshape(n_trees * n_leaves, -1)
        @ np.append(_normalize_vector(query), 1).astype(np.float32)
    ).item
    queue = [(0.0, tree * n_leaves, 1) for tree in range(n_trees)]
    while queue:
        distance, tree_offset, node = heapq.heappop(queue)
        while node < n_leaves:
            margin = get_margin(tree_offset + node)
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (distance + margin * margin, tree_offset, node ^ 1))
        yield tree_offset + node - n_leaves


def build_forest(
    vectors: np.ndarray, n_trees: int, leaf_size: int, rng: np.random.Generator
) -> ProjectionForest:
    """Build trees by recursively splitting at the median along the line between the centroids of two random groups.

    Vectors are first lifted onto a sphere, which reduces maximum inner product search to nearest neighbour search
    (Bachrach et al. 2014).
    """
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.square(scaled).sum(axis=1)
    points = (
        np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        / math.sqrt(sq_norms.max())
    ).astype(np.float32)
    n_leaves = 1 << max(0, math.ceil(math.log2(len(points) / leaf_size)))
    planes = np.zeros((n_trees, n_leaves, points.shape[1]), np.float32)
    leaves = []
    for tree_planes in planes:
        # Pad with a few duplicate rows so that all nodes on a level have the same size.
        nodes = np.resize(
            rng.permutation(len(points)),
            (1, n_leaves * math.ceil(len(points) / n_leaves)),
        )
        while len(nodes) < n_leaves:
            normals, offsets, order = _split_nodes(points[nodes], rng)
            # Queries are zero in the lifted coordinate, so that slot can store the offset instead.
            tree_planes[len(nodes) : 2 * len(nodes)] = np.column_stack(
                [normals[:, :-1], -offsets]
            )
            nodes = np.take_along_axis(nodes, order, axis=1).reshape(2 * len(nodes), -1)
        leaves.append(nodes)
    return ProjectionForest(planes, np.array(leaves, np.int32))


def _split_nodes(
    node_points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split normal, the median projection onto it, and the order of its points by projection."""
    n_nodes, node_size, n_dims = node_points.shape
    projected = (node_points @ rng.standard_normal((n_nodes, n_dims, 1), np.float32))[
        ..., 0
    ]
    signs = np.sign(projected - projected.mean(axis=1, keepdims=True))
    normals = ((signs - signs.mean(axis=1, keepdims=True))[:, None] @ node_points)[:, 0]
    normals /= np.maximum(np.linalg.norm(normals, axis=1, keepdims=True), 1e-20)
    projected = (node_points @ normals[..., None])[..., 0]
    order = np.argsort(projected, axis=1)
    middle_pair = np.take_along_axis(
        projected, order[:, node_size // 2 - 1 : node_size // 2 + 1], axis=1
    )
    return normals, middle_pair.mean(axis=1), order


def _normalize_vector(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / math.sqrt(scaled @ scaled)
