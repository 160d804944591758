"""Vectorised integer hashing and a keyed permutation built from it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FEISTEL_ROUNDS = 6


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with good avalanche behaviour."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of 0 .. size - 1 that any task can evaluate at any index without a lookup table or sort.

    A Feistel network permutes integers of an even bit width. It is reapplied to out-of-range results (cycle-walking:
    Black and Rogaway, "Ciphers with arbitrary finite domains", 2002), which takes under four passes on average.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = splitmix64_mix(np.full(FEISTEL_ROUNDS, self.key % 2**64, np.uint64))
        return splitmix64_mix(seeds + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"A permutation of {self.size} numbers takes only those from 0 to {self.size - 1}."
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64_mix(right ^ round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
