"""Balanced clustering of a sample, and a graph index for nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

# Approximate number of (point, centroid) pairs whose flags a search holds in memory at once.
SEARCH_CHUNK_SIZE = 1 << 21
DISTANCE_CHUNK_SIZE = 1 << 12


def balanced_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the centroids of equal-sized clusters. Requires at least ``num_clusters`` points.

    Uses bisecting k-means with fixed cluster sizes, so centroids that are adjacent in the result
    tend to be close in the vector space.
    """
    if num_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    centred = points - points.mean(axis=0)
    direction = centred[np.argmax((centred**2).sum(axis=1))]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    for _ in range(8):
        order = np.argpartition(centred @ direction, split_index)
        direction = centred[order[split_index:]].mean(axis=0)
    halves = (order[:split_index], num_clusters // 2), (
        order[split_index:],
        num_clusters - num_clusters // 2,
    )
    return np.concatenate(
        [balanced_centroids(points[indices], k) for indices, k in halves]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of centroids, with skip edges at index offsets 1, 2, 4, ...

    The skip edges make every centroid reachable from any other in a few hops.
    """

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 16) -> "CentroidGraph":
        count = len(centroids)
        squared_norms = (centroids**2).sum(axis=1)
        chunks = np.array_split(centroids, 1 + count * count // SEARCH_CHUNK_SIZE)
        knn_edges = [
            np.argsort(squared_norms - 2 * chunk @ centroids.T)[:, : degree + 1]
            for chunk in chunks
        ]
        skip_edges = (
            np.arange(count)[:, None] + (1 << np.arange(count.bit_length()))
        ) % count
        return cls(
            centroids.astype(np.float32),
            np.hstack([np.concatenate(knn_edges), skip_edges]),
        )

    def _distances(
        self, points: np.ndarray, nodes: np.ndarray, visited: np.ndarray
    ) -> np.ndarray:
        """Return each point's distances to its row of ``nodes``, or infinity if already visited."""
        is_new = ~np.take_along_axis(visited, nodes, axis=1)
        is_new[:, 1:] &= nodes[:, 1:] != nodes[:, :-1]
        np.put_along_axis(visited, nodes, True, axis=1)
        distances = np.full(nodes.shape, np.inf, np.float32)
        indices = np.flatnonzero(is_new)
        for chunk in np.array_split(indices, 1 + len(indices) // DISTANCE_CHUNK_SIZE):
            diffs = self.centroids.take(nodes.take(chunk), axis=0)
            diffs -= points.take(chunk // nodes.shape[1], axis=0)
            distances.put(chunk, np.sqrt(np.einsum("ij,ij->i", diffs, diffs)))
        return distances

    def _beam_search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.centroids)
        visited, expanded = np.zeros((2, len(points), count), bool)
        beam = np.tile(np.arange(beam_width) * count // beam_width, (len(points), 1))
        distances = self._distances(points, beam, visited)
        while True:
            top_k = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            beam, distances = (
                np.take_along_axis(a, top_k, axis=1) for a in (beam, distances)
            )
            is_expanded = np.take_along_axis(expanded, beam, axis=1)
            if is_expanded.all():
                return beam, distances
            frontier_indices = np.argsort(is_expanded, axis=1, kind="stable")[
                :, : 1 + beam_width // 4
            ]
            frontier = np.take_along_axis(beam, frontier_indices, axis=1)
            np.put_along_axis(expanded, frontier, True, axis=1)
            neighbours = np.sort(self.edges[frontier].reshape(len(points), -1), axis=1)
            beam = np.hstack([beam, neighbours])
            distances = np.hstack(
                [distances, self._distances(points, neighbours, visited)]
            )

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's approximate ``beam_width`` nearest centroids and their distances.

        The beam search is vectorized: each step expands every point's closest unexpanded centroids.
        """
        count = len(self.centroids)
        beam_width, points = min(beam_width, count), points.astype(np.float32)
        chunk_size = 1 + SEARCH_CHUNK_SIZE // (count + beam_width * self.edges.shape[1])
        chunks = (
            points[start : start + chunk_size]
            for start in range(0, len(points), chunk_size)
        )
        results = [self._beam_search(chunk, beam_width) for chunk in chunks]
        beams, distances = zip(*results, strict=True)
        return np.concatenate(beams), np.concatenate(distances)
