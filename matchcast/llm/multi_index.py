"""Cell grid of an inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a cell is a pair of centroids, one from each. Two codebooks of k
centroids define k * k cells, and the squared distance to a cell is the sum of the squared distances of the halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

LLOYD_ROUNDS = 15
CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first and second halves of each vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Run k-means separately on each half of the sample vectors, with at most ``num_centroids`` clusters."""
        return cls(
            *(
                _k_means(half, num_centroids, rng)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return each vector's ``num_cells`` nearest cells, starting with its own."""
        return np.stack(list(islice(self.traverse(vectors), num_cells)), axis=1)

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the next nearest cell of every vector, using a vectorised multi-sequence algorithm.

        With both codebooks sorted by distance, each grid row is visited from left to right, so the
        next cell is the nearest of the first unvisited cells in each row.
        """
        halves = np.hsplit(vectors, [self.first.shape[1]])
        row_dists = _distances(halves[0], self.first)
        col_dists = _distances(halves[1], self.second)
        col_order = col_dists.argsort(axis=1, kind="stable")
        col_dists = np.pad(
            np.take_along_axis(col_dists, col_order, 1),
            [(0, 0), (0, 1)],
            constant_values=np.inf,
        )
        vector_indices = np.arange(len(vectors))
        visited = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + col_dists[:, :1]
        for _ in range(len(self.first) * len(self.second)):
            row = frontier.argmin(axis=1)
            yield row * len(self.second) + col_order[
                vector_indices, visited[vector_indices, row]
            ]
            visited[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                row_dists[vector_indices, row]
                + col_dists[vector_indices, visited[vector_indices, row]]
            )

    def cells_to_visit(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` on worst-case pairs, with similarity exactly ``cosine``.

        A sample rarely contains both vectors of a matching pair, so pairs are synthesised by rotating one vector
        towards another. A pair counts as found once either vector probes the other's cell.
        """
        if recall >= 1:
            return len(self.first) * len(self.second)
        queries, directions = sample[
            rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))
        ]
        directions = directions + rng.normal(scale=1e-6, size=directions.shape)
        orthogonal = l2_normalise(
            directions - (directions * queries).sum(axis=1, keepdims=True) * queries
        )
        pair_vectors = np.vstack(
            [
                queries,
                l2_normalise(cosine * queries + np.sqrt(1 - cosine**2) * orthogonal),
            ]
        )
        target_cells = np.roll(next(self.traverse(pair_vectors)), CALIBRATION_PAIRS)
        found = np.zeros(CALIBRATION_PAIRS, bool)
        num_probes = 0
        for cells in self.traverse(pair_vectors):
            found = found | (cells == target_cells).reshape(2, -1).any(axis=0)
            num_probes = num_probes + 1
            if found.mean() >= recall:
                break
        return num_probes


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows are unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each vector's squared norm, which does not affect ranking.

    Rounding components to 25 bits makes every sum exact, so a vector gets the same cells in any batch or task.
    """
    vectors, centroids = (
        np.round(matrix * 2**25) / 2**25 for matrix in (vectors, centroids)
    )
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _k_means(
    vectors: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(np.unique(vectors, axis=0))[:num_centroids]
    for _ in range(LLOYD_ROUNDS):
        chunks = np.array_split(vectors, len(vectors) // 1024 + 1)
        assignments = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        centroids = np.stack(
            [
                vectors[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids
