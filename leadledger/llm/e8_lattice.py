"""Locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice, the densest packing in eight dimensions.

Its cells are much more spherical than cubes, so nearby points collide more often and distant points less often.
Decoding follows Conway and Sloane (IEEE Transactions on Information Theory, 1982).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

DIMENSIONS = 8


def _shortest_vectors() -> np.ndarray:
    """Return the 240 vectors from a lattice point to its nearest neighbours (squared length 2, even coordinate sum)."""
    candidates = np.array(
        [
            *product((-1, 0, 1), repeat=DIMENSIONS),
            *product((-0.5, 0.5), repeat=DIMENSIONS),
        ]
    )
    return candidates[
        ((candidates**2).sum(axis=1) == 2) & (candidates.sum(axis=1) % 2 == 0)
    ]


NEIGHBOUR_STEPS = _shortest_vectors()


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    nearest = np.rint(points)
    odd_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    max_error_dims = np.abs(points[odd_rows] - nearest[odd_rows]).argmax(axis=1)
    nearest[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= nearest[odd_rows, max_error_dims], 1, -1
    )
    return nearest


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row.

    E8 is the union of D8 (integer points with an even sum) and D8 shifted by 0.5 in every coordinate.
    """
    integer_points = _nearest_d8_points(points)
    half_integer_points = _nearest_d8_points(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer_points, half_integer_points)


@dataclass(frozen=True)
class LatticeHash:
    """A family of multi-probe LSH tables. The defaults give 99.9% recall for pairs exactly at the distance threshold.

    Attributes:
        tables: Number of independent projections. Each additional one reduces the miss rate by the same factor.
        lattices: Number of 8-dimensional lattices each table projects to; a cell is one point from each. Each
            additional one separates unrelated vectors about 1,000 times better, and needs about twice as many tables.
        probes: Number of nearest neighbouring cells to probe in addition to a vector's home cell.
        spread: Standard deviation, in lattice units, of a projected difference at the distance threshold.
    """

    tables: int = 8
    lattices: int = 2
    probes: int = 2
    spread: float = 0.125
    seed: int = 0

    @property
    def cells_per_table(self) -> int:
        return 1 + self.probes

    def cells(self, unit_vectors: np.ndarray, distance_threshold: float) -> np.ndarray:
        """Return the cell keys for each unit vector and table: the home cell first, then the probed neighbours."""
        num_vectors, dim = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dim])
        keys = np.empty((num_vectors, self.tables, self.cells_per_table), np.int64)
        for table in range(self.tables):
            projection = rng.normal(
                0, self.spread / distance_threshold, (dim, self.lattices * DIMENSIONS)
            )
            points = (
                unit_vectors @ projection + rng.uniform(0, 2, projection.shape[1])
            ).reshape(-1, DIMENSIONS)
            lattice_points = nearest_lattice_points(points)

            # The key is linear in the lattice point, so a step to a neighbour adds a constant to it.
            coefficients = rng.integers(1 << 63, size=(self.lattices, DIMENSIONS))
            keys[:, table, 0] = (2 * lattice_points).astype(np.int64).reshape(
                num_vectors, -1
            ) @ coefficients.ravel() + table
            key_deltas = (
                coefficients @ (2 * NEIGHBOUR_STEPS).astype(np.int64).T
            ).ravel()
            probe_scores = ((points - lattice_points) @ NEIGHBOUR_STEPS.T).reshape(
                num_vectors, -1
            )
            for probe in range(1, self.cells_per_table):
                nearest = probe_scores.argmax(axis=1)
                keys[:, table, probe] = keys[:, table, 0] + key_deltas[nearest]
                probe_scores[np.arange(num_vectors), nearest] = -np.inf
        return keys
