"""Coarse quantizer for an inverted multi-index (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

Each half of a unit vector has its own codebook, and a cell is a pair of centroids. The distance to a cell is the sum of
the two halves' distances, so cells can be probed in order of increasing distance without scanning all of them.

Vectors and centroids are quantized to a fine integer lattice. Distances are therefore exact integers, reproducible
across machines, and a search's radius alone determines which cells it probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from grandstand.session import register_pickle_by_value

register_pickle_by_value(__name__)

_QUANTIZATION_SCALE = 1 << 20
_KMEANS_ITERATIONS = 12
_TRIAL_PAIRS = 4096


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the number of cells to probe per search (``visits``)."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, codes: int, cosine: float, recall: float
    ) -> "MultiIndex":
        """Train ``codes`` centroids per half and tune the probe count to reach ``recall`` at similarity ``cosine``.

        A sample rarely contains both vectors of a real pair, so synthetic pairs are used: sampled vectors are rotated
        by the largest angle that still matches, along directions in which the data vary. The probe count is set high
        enough to find a ``recall`` fraction of those pairs.
        """
        rng = np.random.default_rng(0)
        unit_vectors = l2_normalize(sample)
        index = cls(
            *[
                np.rint(_fit_kmeans(half, codes, rng))
                for half in _quantize_and_split(unit_vectors)
            ]
        )
        queries, samples_a, samples_b = unit_vectors[
            rng.integers(len(unit_vectors), size=(3, _TRIAL_PAIRS))
        ]
        tangents = samples_a - samples_b + 1e-9 * rng.standard_normal(queries.shape)
        tangents -= queries * (tangents * queries).sum(axis=1, keepdims=True)
        neighbors = cosine * queries + math.sqrt(1 - cosine**2) * l2_normalize(tangents)
        probe_counts = [
            index._visits_until(query, neighbor)
            for query, neighbor in zip(queries, neighbors)
        ]
        return replace(
            index, visits=int(np.quantile(probe_counts, recall, method="higher"))
        )

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def _visits_until(self, query: np.ndarray, neighbor: np.ndarray) -> int:
        """Return the number of cells a search from ``query`` must probe to reach the cell containing ``neighbor``."""
        halves = _quantize_and_split(np.vstack([query, neighbor]))
        codebooks = (self.first, self.second)
        (row_distances, neighbor_row_distances), (
            column_distances,
            neighbor_column_distances,
        ) = map(_centroid_distances, halves, codebooks)
        radius = (
            row_distances[neighbor_row_distances.argmin()]
            + column_distances[neighbor_column_distances.argmin()]
        )
        return (
            np.searchsorted(np.sort(column_distances), radius - row_distances).sum() + 1
        )

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's probed cells, nearest first, and its search radius. Ties at the radius are included."""
        probed_cells = []
        radii = np.full(len(vectors), np.inf)
        for cells, distances in self.traverse(vectors):
            if (distances > radii).all():
                break
            probed_cells.append(
                np.where(distances <= radii, cells, probed_cells[0])
                if probed_cells
                else cells
            )
            radii = distances if len(probed_cells) == self.visits else radii
        return np.stack(probed_cells, axis=1), radii

    def distances(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return pairwise distances between ``vectors`` and ``cells``, using the same measure as ``traverse``."""
        rows, columns = np.divmod(cells, len(self.second))
        return _centroid_distances(
            np.hstack(_quantize_and_split(vectors)),
            np.hstack([self.first[rows], self.second[columns]]),
        )

    def visitors(
        self, vectors: np.ndarray, radii: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the ``vectors`` that probe it.

        ``cells`` should be distinct and span only a few grid rows.
        """
        first_half, second_half = _quantize_and_split(vectors)
        rows, columns = np.divmod(cells, len(self.second))
        remaining_radii = {
            row: radii - _centroid_distances(first_half, self.first[[row]])[:, 0]
            for row in np.unique(rows)
        }
        for column in np.unique(columns):
            column_distances = _centroid_distances(second_half, self.second[[column]])[
                :, 0
            ]
            for i in np.flatnonzero(columns == column):
                yield cells[i], np.flatnonzero(
                    column_distances <= remaining_radii[rows[i]]
                )

    def traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each vector's next nearest cell and its distance, using a vectorized multi-sequence algorithm.

        With the centroids of both halves sorted by distance, the nearest unvisited cell is always the first unvisited
        cell of some grid row. The frontier holds the distance to that cell for each row.
        """
        first_half, second_half = _quantize_and_split(vectors)
        rows, row_distances = _rank_centroids(first_half, self.first)
        columns, column_distances = _rank_centroids(second_half, self.second)
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )
        frontier = row_distances + column_distances[:, :1]
        next_column = np.zeros(frontier.shape, np.int32)
        vector_indices = np.arange(len(vectors))
        for step in range(self.cells):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_indices, row]
            yield rows[vector_indices, row] * len(self.second) + columns[
                vector_indices, column
            ], frontier[vector_indices, row]
            next_column[vector_indices, row] = column + 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _quantize_and_split(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        np.rint(l2_normalize(vectors) * _QUANTIZATION_SCALE), 2, axis=1
    )


def _centroid_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * (points @ codebook.T)


def _rank_centroids(
    points: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = _centroid_distances(points, codebook)
    order = distances.argsort(axis=1)
    return order, np.take_along_axis(distances, order, axis=1)


def _fit_kmeans(points: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    codebook = points[rng.choice(len(points), min(codes, len(points)), replace=False)]
    chunks = np.array_split(points, math.ceil(len(points) / 1024))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_centroid_distances(chunk, codebook).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(codebook)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(codebook))[:, None]
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook
