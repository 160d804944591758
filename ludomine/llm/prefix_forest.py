"""LSH forest index over one shard of vectors (Bawa, Condie and Ganesan, "LSH forest", 2005).

Each tree is a sorted array of 64-bit hashes, one bit per random hyperplane. Vectors that share a hash prefix with a
query are contiguous in the array, so lookups use binary search instead of a trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ludomine.llm.texts import concat_ranges
from ludomine.operators.distributed.batches import chunk_slices

HASH_BITS = 64
_HASH_BATCH_SIZE = 512
# Bitmasks for the hash suffix, indexed by prefix length.
_SUFFIX_MASKS = np.array(
    [(1 << (HASH_BITS - depth)) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)


class PrefixForest:
    """Index for maximum inner product search (MIPS).

    An extra coordinate maps all vectors onto a sphere, where a larger inner product with a query means a smaller
    angle (Neyshabur and Srebro, "On symmetric and asymmetric LSHs for inner product search", 2015).
    """

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int) -> None:
        self._planes = _sample_hyperplanes(
            vectors.shape[1] + 1, n_trees * HASH_BITS, seed
        )
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        self.hashes = self._hash(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        )
        self._members = np.argsort(self.hashes, axis=1).astype(np.int32)
        self._sorted = np.take_along_axis(self.hashes, self._members, axis=1)

    def hash_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return the query hashes with shape (n_trees, n_queries)."""
        return self._hash(
            np.pad(
                queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
            )
        )

    def candidates(self, queries: np.ndarray, n_entries: int) -> Iterator[np.ndarray]:
        """Yield the sorted candidate row indices for each query.

        The search starts at the longest prefix match in any tree. The prefix is then shortened in all trees at once,
        skipping depths that add no entries, until it matches at least `n_entries` entries in total.
        """
        hashes = self.hash_queries(queries)
        n_rows = self._sorted.shape[1]
        low, high = self._ranges(hashes, np.full(len(queries), HASH_BITS))
        while len(
            pending := np.flatnonzero(
                (high - low).sum(axis=0) < min(n_entries, self._sorted.size)
            )
        ):
            pending_hashes = hashes[:, pending]
            depths = np.maximum(
                self._match(pending_hashes, low[:, pending] - 1),
                self._match(pending_hashes, high[:, pending]),
            )
            low[:, pending], high[:, pending] = self._ranges(pending_hashes, depths)

        tree_offsets = np.arange(len(low)) * n_rows
        row_indices = self._members.ravel()
        for starts, ends in zip(low.T, high.T):
            is_candidate = np.zeros(n_rows, bool)
            is_candidate[
                row_indices[concat_ranges(tree_offsets + starts, ends - starts)]
            ] = True
            yield np.flatnonzero(is_candidate)

    def entries_to_reach(
        self, query_hashes: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return, for each (query, row) pair, the minimum `n_entries` at which `candidates` includes the row."""
        depths = _common_prefix_length(query_hashes, self.hashes[:, rows]).max(axis=0)
        low, high = self._ranges(query_hashes, np.minimum(depths + 1, HASH_BITS))
        return np.where(depths < HASH_BITS, (high - low).sum(axis=0), 0) + 1

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        bits = [
            np.packbits(vectors[rows] @ self._planes > 0, axis=1)
            for rows in chunk_slices(len(vectors), _HASH_BATCH_SIZE)
        ]
        return np.ascontiguousarray(np.vstack(bits).view(">u8").T, np.uint64)

    def _ranges(
        self, hashes: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the sorted entries that match the first `depths` bits, per tree and query."""
        masks = _SUFFIX_MASKS[depths]
        low = [
            np.searchsorted(tree, query_hashes & ~masks, "left")
            for tree, query_hashes in zip(self._sorted, hashes)
        ]
        high = [
            np.searchsorted(tree, query_hashes | masks, "right")
            for tree, query_hashes in zip(self._sorted, hashes)
        ]
        return np.array(low), np.array(high)

    def _match(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each query's longest common prefix length with the entries at `positions`, across all trees."""
        clipped = np.clip(positions, 0, self._sorted.shape[1] - 1)
        lengths = _common_prefix_length(
            hashes, np.take_along_axis(self._sorted, clipped, axis=1)
        )
        return np.where(clipped == positions, lengths, 0).max(axis=0)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return HASH_BITS - np.searchsorted(_SUFFIX_MASKS[::-1], a ^ b)


def _sample_hyperplanes(n_dimensions: int, n_planes: int, seed: int) -> np.ndarray:
    """Sample random hyperplane normals, orthogonalised in blocks so that adjacent hash bits are not redundant."""
    rng = np.random.default_rng(seed)
    block_size = min(n_dimensions, HASH_BITS)
    blocks = np.linalg.qr(
        rng.standard_normal((-(-n_planes // block_size), n_dimensions, block_size))
    ).Q
    return np.hstack(tuple(blocks))[:, :n_planes].astype(np.float32)
