"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word decodes to the unique codeword within Hamming distance 3, so decoding acts as an error-tolerant
hash (Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing",
2000): a word and all its one-bit neighbours decode to at most six codewords.

Each fingerprint is split into three segments. If two fingerprints differ in at most four bits, some pair of segments
contains at most two of those bits. On that pair, a midpoint lies within one bit of both fingerprints, so both produce
the key formed from its two codeword indices. There are no false negatives, and at most 33 keys per fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
WORD_BITS, INDEX_BITS = 23, 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _errors_by_syndrome() -> np.ndarray:
    patterns = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns], np.int32)
    return errors[np.argsort(_syndromes(errors))]


_ERRORS = _errors_by_syndrome()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12 information bits of the codeword nearest to each 23-bit word."""
    return (words ^ _ERRORS[_syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint indices and keys. Fingerprints within `MAX_DISTANCE` bits share a key."""
    neighbour_indices = []
    for offset, width in SEGMENTS:
        segment = ((fingerprints >> offset) & ((1 << width) - 1)).astype(np.int32)
        flip_masks = np.array([0, *(1 << bit for bit in range(width))], np.int32)
        neighbour_indices.append(codeword_indices(segment[:, None] ^ flip_masks))

    keys = []
    for pair_id, (first, second) in enumerate(combinations(neighbour_indices, 2)):
        prefix = pair_id << 2 * INDEX_BITS
        keys += [
            prefix | first << INDEX_BITS | second[:, :1],
            prefix | first[:, :1] << INDEX_BITS | second,
        ]
    keys = np.sort(np.hstack(keys), axis=1)
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_first_occurrence)[0], keys[is_first_occurrence]
