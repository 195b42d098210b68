"""Multi-probe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

Hashing follows Datar et al. (2004), and probing follows Lv et al., "Multi-probe LSH" (2007). An
extra coordinate gives all vectors the same norm (Bachrach et al., 2014), so maximizing the inner
product is equivalent to minimizing Euclidean distance.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np

# Slot width as a multiple of the typical distance from a query to a true neighbour.
_WIDTH_PER_DISTANCE = 2.5
_MAX_PROBES_PER_TABLE = 512
_MAX_HASHES = 40
# Sending and looking up a probe costs about as much as scoring this many candidates.
_PROBE_COST = 4
# Keys are sums of small multiples of values below this bound, so doubles represent them exactly.
_KEY_RANGE = 1 << 40


def _build_perturbation_matrix(hashes: int) -> np.ndarray:
    """Build a binary matrix with one perturbation set per column, most likely sets first.

    Row ``i`` marks the sets that cross the query's ``i``-th nearest slot boundary. The ``i``-th
    row from the end is the opposite boundary of the same slot, and no set crosses both.
    """
    n_boundaries = 2 * hashes
    expected_scores = (np.arange(1, n_boundaries + 1) / (n_boundaries + 1)) ** 2
    perturbations = [()]
    heap = [(expected_scores[0], (0,))] if hashes else []
    while heap and len(perturbations) < _MAX_PROBES_PER_TABLE:
        score, boundaries = heapq.heappop(heap)
        if all(
            n_boundaries - 1 - boundary not in boundaries for boundary in boundaries
        ):
            perturbations.append(boundaries)
        if (next_idx := boundaries[-1] + 1) < n_boundaries:
            score += expected_scores[next_idx]
            heapq.heappush(
                heap,
                (score - expected_scores[next_idx - 1], (*boundaries[:-1], next_idx)),
            )
            heapq.heappush(heap, (score, (*boundaries, next_idx)))
    matrix = np.zeros((n_boundaries, len(perturbations)))
    for column, boundaries in enumerate(perturbations):
        matrix[list(boundaries), column] = 1
    return matrix


@dataclass(frozen=True)
class HashFamily:
    """LSH tables that each combine several ``floor(dot(direction, vector) + offset)`` hashes.

    Bucket keys are linear in the slot indices, so a probe key is the query's key plus a delta.
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    table_keys: np.ndarray
    perturbations: np.ndarray
    max_norm: float
    probes: int

    @classmethod
    def draw(
        cls,
        dimension: int,
        max_norm: float,
        tables: int,
        hashes: int,
        width: float,
        seed: int = 0,
    ) -> "HashFamily":
        """Sample a random family with the maximum probe count. ``hashes=0`` gives one bucket."""
        rng = np.random.default_rng(seed)
        perturbations = _build_perturbation_matrix(hashes)
        return cls(
            directions=rng.standard_normal((dimension + 1, tables * hashes)) / width,
            offsets=rng.random((tables, hashes)),
            multipliers=rng.integers(_KEY_RANGE, size=(tables, hashes)),
            table_keys=rng.integers(_KEY_RANGE, size=tables),
            perturbations=perturbations,
            max_norm=max_norm,
            probes=tables * perturbations.shape[1],
        )

    @property
    def dimension(self) -> int:
        return len(self.directions) - 1

    def _positions(self, scaled_vectors: np.ndarray) -> np.ndarray:
        extra_coord = np.sqrt(
            np.maximum(0, 1 - (scaled_vectors**2).sum(axis=1, keepdims=True))
        )
        projected = np.hstack([scaled_vectors, extra_coord]) @ self.directions
        return projected.reshape(len(projected), *self.offsets.shape) + self.offsets

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.multipliers).sum(
            2
        ) + self.table_keys

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(self._positions(vectors / self.max_norm))

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe sequence across all tables, most likely buckets first.

        A neighbour's projection is normally distributed around the query's, so the hit probability
        decreases with the sum of squared distances to the boundaries a probe crosses.
        """
        positions = self._positions(
            queries / np.linalg.norm(queries, axis=1, keepdims=True)
        )
        distances = np.concatenate([positions % 1, 1 - positions % 1], axis=2)
        steps = np.concatenate([-self.multipliers, self.multipliers], axis=1)[
            None
        ].astype(float)
        order = distances.argsort(axis=2)
        scores = np.take_along_axis(distances, order, 2) ** 2 @ self.perturbations
        deltas = np.take_along_axis(steps, order, 2) @ self.perturbations
        keys = (self._keys(positions)[..., None] + deltas.astype(np.int64)).reshape(
            len(queries), -1
        )
        return np.take_along_axis(
            keys, scores.reshape(keys.shape).argsort()[:, : self.probes], 1
        )


def _count_required_probes(
    family: HashFamily, queries: np.ndarray, buckets: list[np.ndarray]
) -> np.ndarray:
    """Count the probes each query needs to retrieve each of its vectors; infinite if unreachable."""
    probe_counts = []
    for probes, keys in zip(family.probe_keys(queries), buckets):
        order = probes.argsort()
        indices = order[np.searchsorted(probes, keys, sorter=order) % len(probes)]
        probe_counts.append(
            np.where(probes[indices] == keys, indices + 1, np.inf).min(axis=1)
        )
    return np.concatenate(probe_counts)


def tune_hash_family(
    exhaustive: HashFamily,
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    sample_vectors: np.ndarray,
    n_rows: int,
    tables: int,
    target_recall: float,
) -> tuple[HashFamily, float]:
    """Return the cheapest family that meets ``target_recall`` on ``neighbours``, and its recall.

    More hashes give smaller buckets but require more probes. ``sample_vectors`` is used to estimate
    how many of the ``n_rows`` vectors a query would score. Falls back to the single-bucket
    ``exhaustive`` family only if no other meets the target, e.g. when a few vectors have much
    larger norms than the rest.
    """
    best, min_cost = (exhaustive, 1.0), np.inf
    projections = [
        vectors @ query / np.linalg.norm(query)
        for query, vectors in zip(queries, neighbours)
    ]
    squared_distance = (
        2 - 2 * np.quantile(np.concatenate(projections), 0.25) / exhaustive.max_norm
    )
    width = _WIDTH_PER_DISTANCE * np.sqrt(max(squared_distance, 1e-4))
    for hashes in range(2, _MAX_HASHES + 1, 2):
        family = HashFamily.draw(
            exhaustive.dimension, exhaustive.max_norm, tables, hashes, width
        )
        neighbour_probes = _count_required_probes(
            family, queries, list(map(family.bucket_keys, neighbours))
        )
        n_probes = max(
            np.quantile(neighbour_probes, target_recall, method="higher"), tables
        )
        if np.isinf(n_probes):
            break
        sample_probes = _count_required_probes(
            family, queries, [family.bucket_keys(sample_vectors)] * len(queries)
        )
        cost = n_rows * np.mean(sample_probes <= n_probes) + _PROBE_COST * n_probes
        if cost < min_cost:
            best = replace(family, probes=int(n_probes)), np.mean(
                neighbour_probes <= n_probes
            )
            min_cost = cost
    return best
