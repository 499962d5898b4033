"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

Each vector is randomly rotated and hashed to the nearest signed basis vector. The rotation is
approximated by three rounds of random sign flips, each followed by a fast Hadamard transform.
"""

import functools
import math

import numpy as np

from scrubwell.llm.arrays import mix64

NUM_PROBES = 4

_MIN_WIDTH = 32
_VALUES_PER_BATCH = 2**17
_TRIAL_PAIRS = 1000


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Hadamard transform along axis 0, whose size must be a power of two."""
    width, values = len(values), values.copy()
    for stride in 2 ** np.arange(width.bit_length() - 1):
        pairs = values.reshape(width // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
    return values


class CrossPolytopeLsh:
    """LSH with ``num_tables`` hash tables, each keyed by ``num_hashes`` random rotations."""

    def __init__(
        self, width: int, num_tables: int, num_hashes: int, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        self._signs = rng.choice(
            np.float32([-1, 1]), (3, width, num_tables, num_hashes, 1)
        )
        self._salts = rng.integers(2**62, size=(num_tables, num_hashes, 1))

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe, indexed by vector and table.

        The vector's primary bucket comes first, then those most likely to hold its neighbours.
        """
        batch_size = max(_VALUES_PER_BATCH // self._signs[0].size, 1)
        batches = np.split(
            unit_vectors, range(batch_size, len(unit_vectors), batch_size)
        )
        return np.concatenate([self._probe(batch) for batch in batches])

    def _probe(self, unit_vectors: np.ndarray) -> np.ndarray:
        rotated = np.zeros((self._signs.shape[1], 1, 1, len(unit_vectors)), np.float32)
        rotated[: unit_vectors.shape[1], 0, 0] = unit_vectors.T
        for signs in self._signs:
            rotated = hadamard_transform(rotated * signs)
        rotated = np.ascontiguousarray(rotated.transpose(3, 1, 2, 0))

        top_axes = np.argsort(-np.abs(rotated), axis=-1)[..., :NUM_PROBES]
        top_coords = np.take_along_axis(rotated, top_axes, axis=-1)
        hashes = mix64(2 * top_axes + (top_coords < 0) + self._salts)
        primary = hashes[..., 0].sum(axis=-1, keepdims=True)
        # A neighbour is most likely to differ in the single rotation with the smallest margin.
        flat_shape = (*primary.shape[:2], -1)
        margins = (np.abs(top_coords[..., :1]) - np.abs(top_coords[..., 1:])).reshape(
            flat_shape
        )
        alternates = primary + (hashes[..., 1:] - hashes[..., :1]).reshape(flat_shape)
        closest = np.argsort(margins, axis=-1)[..., : NUM_PROBES - 1]
        return np.concatenate(
            [primary, np.take_along_axis(alternates, closest, axis=-1)], axis=-1
        )


@functools.lru_cache(maxsize=8)
def tuned_hasher(
    dimension: int, vectors: int, cosine: float, miss_rate: float
) -> CrossPolytopeLsh:
    """Build a hasher with far more buckets than ``vectors`` and high recall at ``cosine``.

    The per-table collision probability at that similarity is estimated from random pairs, and
    enough tables are used to reduce the false negative rate to ``miss_rate``. Recall is therefore
    independent of dataset size.
    """
    width = max(1 << (dimension - 1).bit_length(), _MIN_WIDTH)
    num_hashes = max(math.ceil(math.log(32 * vectors, 2 * width)), 2)

    queries, orthogonal = np.random.default_rng(1).normal(size=(2, _TRIAL_PAIRS, width))
    queries = unit_rows(queries)
    orthogonal = unit_rows(
        orthogonal - queries * (queries * orthogonal).sum(axis=1, keepdims=True)
    )
    neighbours = cosine * queries + math.sqrt(1 - cosine**2) * orthogonal
    hasher = CrossPolytopeLsh(width, 4, num_hashes)
    hit_rate = (
        (hasher.buckets(queries) == hasher.buckets(neighbours)[..., :1])
        .any(axis=-1)
        .mean()
    )
    num_tables = math.ceil(
        math.log(miss_rate, 1 - np.clip(hit_rate, 1 / _TRIAL_PAIRS, 0.9))
    )
    return CrossPolytopeLsh(width, num_tables, num_hashes)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
