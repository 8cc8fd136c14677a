"""Wavelet matrix for one shard of token ids (Claude, Navarro and Ordóñez, 2015).

Plane 0 holds the most significant bit of every symbol. Each later plane holds the next bit, after
a stable partition of the symbols by their previous bit, zeros first. Rank maps a position down the
planes and select maps it back up, so queries do not need to decode the sequence.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8
COUNT_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed into ``blocks``, with cumulative ``ones`` at each block boundary."""

    blocks: np.ndarray
    ones: np.ndarray
    length: int

    @property
    def zeros(self) -> int:
        """The number of 0 bits, which is where the 1 bits start in the next plane."""
        return self.length - int(self.ones[-1])

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.blocks.ravel()[positions >> 3] >> (7 - (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the 1 bits before each position."""
        block, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_mask = np.arange(BLOCK_BITS) < bit_offsets[:, None]
        bits = np.unpackbits(self.blocks[block], axis=1)
        return self.ones[block] + np.count_nonzero(bits & prefix_mask, axis=1)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = (
            self.ones if bit else np.arange(len(self.ones)) * BLOCK_BITS - self.ones
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        running_counts = np.cumsum(
            np.unpackbits(self.blocks[block], axis=1) == bit, axis=1, dtype=np.int16
        )
        return block * BLOCK_BITS + np.argmax(
            running_counts > (ranks - block_ranks[block])[:, None], axis=1
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map the ``positions`` of symbols with the given ``bits`` to the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``length`` tokens, encoded as the three byte strings stored in a shard file.

    A token's symbol is its index in ``alphabet``, which lists the shard's tokens by descending
    frequency. This needs fewer planes than raw token ids and keeps the top planes compressible.
    """

    length: int
    alphabet: bytes
    planes: bytes
    ranks: bytes

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty array of token ids."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols = token_to_symbol.take(tokens)

        depth, num_blocks = _compute_shape(len(alphabet), len(tokens))
        planes = np.zeros((depth, num_blocks * BLOCK_BYTES), np.uint8)
        for plane, shift in zip(planes, reversed(range(depth))):
            bits = (symbols & (1 << shift)) != 0
            plane[: -(-len(tokens) // 8)] = np.packbits(bits)
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        popcounts = (
            np.bitwise_count(planes.view(np.uint64))
            .reshape(depth, num_blocks, -1)
            .sum(axis=2)
        )
        ranks = np.pad(popcounts.cumsum(axis=1), ((0, 0), (1, 0))).astype(COUNT_DTYPE)
        return cls(
            len(tokens),
            alphabet.astype(COUNT_DTYPE).tobytes(),
            planes.tobytes(),
            ranks.tobytes(),
        )

    def decode(self) -> np.ndarray:
        """Decode all tokens by inverting the stable partitions, starting from the last plane."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self._tokens())))
        for shift, plane in enumerate(reversed(self._planes())):
            bits = np.unpackbits(plane.blocks, count=self.length).view(bool)
            partitioned = symbols
            symbols = np.empty_like(symbols)
            symbols[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            symbols[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return self._tokens().take(symbols)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self._planes():
            bits = plane.bits_at(positions)
            symbols = symbols * 2 + bits
            positions = plane.descend(positions, bits)
        return self._tokens()[symbols]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        run_start, run_end = self._run(
            token, start, self.length if end is None else end
        )
        return run_end - run_start

    def locate(self, token: int, occurrence_indices: np.ndarray) -> np.ndarray:
        """Return the positions of ``token`` for the zero-based ``occurrence_indices``."""
        positions = self._run(token, 0, self.length)[0] + occurrence_indices
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _run(self, token: int, start: int, end: int) -> list[int]:
        """Return the contiguous range that the token's occurrences occupy after the last plane."""
        path = self._path(token)
        bounds = np.array([start, end])
        for plane, bit in path:
            bounds = plane.descend(bounds, bit)
        return bounds.tolist() if path else [0, 0]

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the token's ``(plane, bit)`` pairs, or an empty list if it does not occur."""
        planes = self._planes()
        return [
            (plane, symbol >> shift & 1)
            for symbol in np.flatnonzero(self._tokens() == token).tolist()
            for plane, shift in zip(planes, reversed(range(len(planes))))
        ]

    def _tokens(self) -> np.ndarray:
        return np.frombuffer(self.alphabet, COUNT_DTYPE)

    def _planes(self) -> list[BitPlane]:
        depth, num_blocks = _compute_shape(len(self._tokens()), self.length)
        planes = np.frombuffer(self.planes, np.uint8).reshape(
            depth, num_blocks, BLOCK_BYTES
        )
        ranks = np.frombuffer(self.ranks, COUNT_DTYPE).reshape(depth, num_blocks + 1)
        return [
            BitPlane(plane, ones, self.length) for plane, ones in zip(planes, ranks)
        ]


def _compute_shape(alphabet_size: int, length: int) -> tuple[int, int]:
    """Return the number of planes and the number of blocks per plane."""
    return max((alphabet_size - 1).bit_length(), 1), length // BLOCK_BITS + 1
