"""Balanced centroids and their search graph: the part of the vector index that every task holds in memory."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_GRAPH_NEIGHBOURS = 16
_BEAM_WIDTH = 16
# Searches are batched so that the largest intermediate array has about this many elements.
_MAX_MATRIX_CELLS = 1 << 22
# Clamp distances to this minimum so that distance ratios stay defined when a point coincides with a centroid.
MIN_DISTANCE = 1e-3


def balanced_centroids(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the centroids of ``k`` equal-sized clusters, using recursive bisection with size-constrained 2-means."""
    if k == 1:
        return [points.mean(axis=0)]
    left_k = k // 2
    split_index = len(points) * left_k // k
    direction = rng.normal(size=points.shape[1]).astype(points.dtype)
    for _ in range(8):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return balanced_centroids(left, left_k, rng) + balanced_centroids(
        right, k - left_k, rng
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A centroid search graph with nearest-neighbour links and long-range links across the cluster hierarchy."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, k: int) -> "CentroidGraph":
        """Fit ``k`` centroids and build their graph. Each centroid links to the next, so the graph is connected."""
        centroids = np.array(
            balanced_centroids(points, k, np.random.default_rng(0)), np.float32
        )
        node_ids = np.arange(k)[:, None]
        half_sq_norms = (centroids**2).sum(axis=1) / 2
        degree = min(_GRAPH_NEIGHBOURS + 1, k)
        blocks = np.array_split(centroids, k * k // _MAX_MATRIX_CELLS + 1)
        knn = [
            np.argpartition(half_sq_norms - block @ centroids.T, degree - 1)[
                :, :degree
            ].copy()
            for block in blocks
        ]
        links = np.sort(
            np.hstack(
                [np.concatenate(knn), (node_ids + 2 ** np.arange(k.bit_length())) % k]
            )
        )
        links[:, 1:] = np.where(links[:, 1:] == links[:, :-1], node_ids, links[:, 1:])
        return cls(centroids, links.astype(np.int32))

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        diffs = self.centroids[nodes] - points
        return np.maximum(np.sqrt(np.einsum("ij,ij->i", diffs, diffs)), MIN_DISTANCE)

    def _blocks(self, points: np.ndarray, cells_per_point: int) -> Iterator[np.ndarray]:
        block_size = (
            _MAX_MATRIX_CELLS
            // max(cells_per_point, self.links.shape[1] * points.shape[1])
            + 1
        )
        return (
            points[start : start + block_size]
            for start in range(0, len(points), block_size)
        )

    def _beam_search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's approximate nearest centroids and their distances, sorted by ascending distance."""
        nodes = np.zeros((len(points), _BEAM_WIDTH), np.int32)
        distances = np.full(nodes.shape, np.inf, np.float32)
        distances[:, 0] = self._distances(points, nodes[:, 0])
        is_open = np.isfinite(distances)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, 0] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            beam_index = is_open[active].argmax(axis=1)
            is_open[active, beam_index] = False
            neighbours = self.links[nodes[active, beam_index]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            neighbour_distances = np.full(neighbours.shape, np.inf, np.float32)
            neighbour_distances[is_new] = self._distances(
                points[active[is_new.nonzero()[0]]], neighbours[is_new]
            )
            best = np.argsort(
                np.hstack([distances[active], neighbour_distances]), kind="stable"
            )[:, :_BEAM_WIDTH]
            for beam, candidates in (
                (nodes, neighbours),
                (distances, neighbour_distances),
                (is_open, is_new),
            ):
                beam[active] = np.take_along_axis(
                    np.hstack([beam[active], candidates]), best, axis=1
                )
        return nodes, distances

    def assign(
        self, points: np.ndarray, ratio: float, max_replicas: int
    ) -> list[np.ndarray]:
        """Assign each point to at most ``max_replicas`` centroids within ``ratio`` times the nearest one's distance."""
        assignments = []
        for block in self._blocks(points, len(self.centroids)):
            nodes, distances = (
                result[:, :max_replicas] for result in self._beam_search(block)
            )
            assignments += [
                ids[mask]
                for ids, mask in zip(
                    nodes, distances <= ratio * distances[:, :1], strict=True
                )
            ]
        return assignments

    def route(self, points: np.ndarray, ratio: float) -> list[np.ndarray]:
        """Return each point's centroids within ``ratio`` times the nearest one's distance, with no limit on the count.

        Runs a breadth-first search from the nearest centroids, expanding only nodes within that radius.
        """
        routes = []
        for block in self._blocks(points, max(self.centroids.size, self.links.size)):
            nodes, distances = self._beam_search(block)
            selected, visited, frontier = np.zeros(
                (3, len(block), len(self.centroids)), bool
            )
            np.put_along_axis(frontier, nodes, True, axis=1)
            while frontier.any():
                point_ids, node_ids = frontier.nonzero()
                in_radius = (
                    self._distances(block[point_ids], node_ids)
                    <= ratio * distances[point_ids, 0]
                )
                selected[point_ids[in_radius], node_ids[in_radius]] = True
                visited |= frontier
                frontier[
                    point_ids[in_radius, None], self.links[node_ids[in_radius]]
                ] = True
                frontier &= ~visited
            routes += [np.flatnonzero(mask) for mask in selected]
        return routes
