"""Cross-polytope LSH of unit vectors (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015)."""

import numpy as np

ROTATION_STEPS = 3
CELLS_PER_BATCH = 1 << 21


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose length is a power of two."""
    width = rows.shape[1]
    for _ in range(width.bit_length() - 1):
        even, odd = rows[:, 0::2], rows[:, 1::2]
        rows = np.concatenate([even + odd, even - odd], axis=1)
    return rows / np.sqrt(width)


class CrossPolytopeHash:
    """Hash vectors by direction into ``tables`` independent tables of ``2 ** bits`` buckets each.

    Each hash rotates a vector with three rounds of random sign flips and a Hadamard transform, then
    selects the nearest signed axis. A bucket id concatenates as many hashes as ``bits`` requires;
    the last may use only a subset of the axes. Bucket ids are unique across tables.
    """

    def __init__(self, dimension: int, bits: int, tables: int, seed: int):
        self.width = 1 << (dimension - 1).bit_length()
        self.buckets_per_table = 1 << bits
        n_full_hashes, extra_bits = divmod(bits, self.width.bit_length())
        self.axes = [self.width] * n_full_hashes + (
            [1 << (extra_bits - 1)] if extra_bits else []
        )
        shape = (tables, len(self.axes), ROTATION_STEPS, self.width)
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ``probes`` nearest buckets in each table for each vector."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        unit_vectors = np.pad(
            unit_vectors, ((0, 0), (0, self.width - unit_vectors.shape[1]))
        )
        batch_size = max(CELLS_PER_BATCH // (2 * self.width * probes), 1)
        return np.block(
            [
                [self._probe(batch, table, probes) for table in range(len(self.signs))]
                for batch in np.split(
                    unit_vectors, range(batch_size, len(unit_vectors), batch_size)
                )
            ]
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return the top buckets by total score; pruning to ``probes`` per hash is lossless."""
        scores = np.zeros((len(unit_vectors), 1))
        buckets = np.full((len(unit_vectors), 1), table)
        for signs, n_axes in zip(self.signs[table], self.axes):
            rotated = unit_vectors
            for flips in signs:
                rotated = hadamard_transform(rotated * flips)
            vertex_scores = np.hstack([rotated[:, :n_axes], -rotated[:, :n_axes]])
            scores = (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
            prefix_idx, vertex_idx = np.divmod(top_idx, 2 * n_axes)
            scores = np.take_along_axis(scores, top_idx, axis=1)
            buckets = (
                np.take_along_axis(buckets, prefix_idx, axis=1) * 2 * n_axes
                + vertex_idx
            )
        return buckets
