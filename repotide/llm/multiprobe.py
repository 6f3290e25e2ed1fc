"""LSH tables based on Gaussian (2-stable) projections, with multi-probe sequence generation.

Each bucket is a tuple of slots ``floor((a . x) / width + b)``. A near neighbour outside the query's bucket is most
likely just across the slot boundaries closest to the query, so buckets are probed in order of the sum of squared
distances to the boundaries crossed. See Lv et al., "Multi-probe LSH", 2007.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HashTables:
    """Random projection ``directions`` and ``shifts``, plus ``mixers`` that hash a table's slots to a bucket id."""

    directions: np.ndarray
    shifts: np.ndarray
    mixers: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, num_tables: int, num_slots: int, width: float, seed: int
    ) -> HashTables:
        """Generate random hash tables. With zero slots, each table has a single bucket."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((dimensions, num_tables, num_slots)) / width
        return cls(
            directions,
            rng.random((num_tables, num_slots)),
            rng.integers(1 << 62, size=(num_tables, num_slots)),
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket id in each table."""
        return (np.floor(self._positions(points)).astype(np.int64) * self.mixers).sum(
            axis=2
        )

    def probes(self, points: np.ndarray, max_probes: int) -> np.ndarray:
        """Return up to ``max_probes`` buckets per point and table by increasing cost, starting with the point's own."""
        fractions = self._positions(points) % 1
        slot_order = np.argsort(np.minimum(fractions, 1 - fractions), axis=2)
        distances = np.take_along_axis(
            np.minimum(fractions, 1 - fractions), slot_order, axis=2
        )
        steps = np.take_along_axis(
            np.where(fractions < 0.5, -self.mixers, self.mixers), slot_order, axis=2
        )
        perturbations = perturbation_sets(self.shifts.shape[1], 2 * max_probes).T
        costs = (
            np.concatenate((distances, 1 - distances[..., ::-1]), axis=2) ** 2
            @ perturbations
        )
        bucket_deltas = (
            np.concatenate((steps, -steps[..., ::-1]), axis=2) @ perturbations
        )
        probe_order = np.argsort(costs, axis=2, kind="stable")[..., :max_probes]
        return self.buckets(points)[..., None] + np.take_along_axis(
            bucket_deltas, probe_order, axis=2
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, axes=1) + self.shifts


def perturbation_sets(num_slots: int, max_sets: int) -> np.ndarray:
    """Return up to ``max_sets`` perturbation sets with the lowest expected cost, as 0/1 rows of boundaries to cross.

    Boundaries are indexed from nearest to farthest from the query, so ``j`` is opposite ``2 * num_slots - 1 - j``.
    """
    num_boundaries = 2 * num_slots
    expected_costs = ((np.arange(num_boundaries) + 0.5) / max(num_boundaries, 1)) ** 2
    valid_sets = [()]
    heap = [(expected_costs[0], (0,))] if num_slots else []
    while heap and len(valid_sets) < max_sets:
        _, crossed = heapq.heappop(heap)
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            valid_sets.append(crossed)
        if (next_boundary := crossed[-1] + 1) < num_boundaries:
            for successor in (*crossed[:-1], next_boundary), (*crossed, next_boundary):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in crossed for boundary in range(num_boundaries)]
            for crossed in valid_sets
        ],
        np.int64,
    )
