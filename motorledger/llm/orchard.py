"""Exact nearest-neighbour search in a small codebook.

See Orchard, "A fast nearest-neighbor search algorithm" (ICASSP 1991). If a point is at distance r
from an entry, any entry at least as close to the point lies within 2r of that entry. The search
therefore scans the current entry's neighbours in order of distance and stops beyond 2r. When it
finds a closer entry, it switches to that entry's neighbour list. Visited entries are tracked so
that no distance is computed twice.
"""

from __future__ import annotations

import numpy as np

# Neighbour lists are scanned in strides, for many points at once, so that each step is vectorised.
_STRIDE = 16
_CELL_BATCH_SIZE = 1 << 15
_MAX_DISTANCE = np.iinfo(np.int64).max
# Up to this squared norm, squared distances are at most 2**24 and therefore exact in float32.
_INT16_NORM_LIMIT = 1 << 22


class OrchardIndex:
    """Sorted neighbour lists for an int64 codebook. Squared distances must fit in int64."""

    def __init__(self, entries: np.ndarray) -> None:
        self._entries = _downcast_vectors(entries)
        norms = _squared_norms(entries)
        pairwise_distances = norms[:, None] + norms - 2 * entries @ entries.T
        order = np.argsort(pairwise_distances, axis=1, kind="stable")
        # A neighbour is in range if the point's squared distance is at least a quarter of its own.
        thresholds = -(-np.take_along_axis(pairwise_distances, order, axis=1) // 4)
        padding = (0, 0), (0, _STRIDE - len(entries) % _STRIDE)
        # One row per stride. Lists are contiguous, and each ends with an out-of-range sentinel.
        self._strides_per_list = len(entries) // _STRIDE + 1
        self._neighbours = np.pad(order, padding).reshape(-1, _STRIDE)
        self._thresholds = np.pad(
            thresholds, padding, constant_values=_MAX_DISTANCE
        ).reshape(-1, _STRIDE)
        self._by_sum = np.argsort(entries.sum(axis=1))
        self._sums = entries.sum(axis=1)[self._by_sum]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry (lowest index on ties) and its squared distance."""
        batches = map(
            _downcast_vectors,
            np.array_split(points, 1 + points.size // _CELL_BATCH_SIZE),
        )
        return tuple(map(np.concatenate, zip(*map(self._search, batches))))

    def distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``points[i]`` to the entry with index ``entries[i]``."""
        differences = self._entries.take(entries, axis=0) - points
        if differences.dtype != np.int16:
            return _squared_norms(differences)
        squares = differences.astype(np.float32)
        squares *= squares
        return (squares @ np.ones(squares.shape[1], np.float32)).astype(np.int64)

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_entries = len(self._entries)
        active = np.arange(len(points))
        # Nearby points have similar coordinate sums, which gives a cheap initial guess.
        best = self._by_sum[np.searchsorted(self._sums[:-1], points.sum(axis=1))]
        best_distance = self.distances(points, best)
        stride = best * self._strides_per_list
        unvisited = np.ones(len(points) * num_entries, bool)
        unvisited[active * num_entries + best] = False
        while len(active):
            prev_best = best[active]
            current_stride = stride[active]
            neighbours = self._neighbours.take(current_stride, axis=0)
            in_range = (
                self._thresholds.take(current_stride, axis=0)
                <= best_distance[active, None]
            )
            pair_ids = active[:, None] * num_entries + neighbours
            to_visit = np.flatnonzero(in_range & unvisited.take(pair_ids))
            unvisited[pair_ids.take(to_visit)] = False
            point_ids = active.take(to_visit // _STRIDE)
            entries = neighbours.take(to_visit)
            distances = self.distances(points.take(point_ids, axis=0), entries)

            # Few entries match or beat the current best, so filter to those before updating.
            candidates = np.flatnonzero(distances <= best_distance.take(point_ids))
            point_ids = point_ids[candidates]
            entries = entries[candidates]
            distances = distances[candidates]
            best[point_ids[distances < best_distance[point_ids]]] = num_entries
            np.minimum.at(best_distance, point_ids, distances)
            np.minimum.at(
                best,
                point_ids,
                np.where(distances == best_distance[point_ids], entries, num_entries),
            )

            best_changed = best[active] != prev_best
            stride[active] = np.where(
                best_changed, best[active] * self._strides_per_list, current_stride + 1
            )
            active = active[best_changed | in_range[:, -1]]
        return best, best_distance


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _downcast_vectors(vectors: np.ndarray) -> np.ndarray:
    """Downcast to int16 if the norms are small enough, since the search is memory-bound."""
    can_downcast = _squared_norms(vectors).max(initial=0) <= _INT16_NORM_LIMIT
    return vectors.astype(np.int16) if can_downcast else vectors
