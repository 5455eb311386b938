"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Flipping one bit leaves the word within distance 4 of that codeword, and no word has more than six
codewords within that distance. Two words that differ in at most one bit therefore always collide:
the nearest codeword of one is among the nearby codewords of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
NO_CODEWORD = -1

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within 4 bits of each word, as six columns, nearest first."""
    errors = _build_syndrome_table()[_compute_syndromes(words)]
    return np.where(errors < 0, NO_CODEWORD, (words[:, None] ^ errors) >> _CHECK_BITS)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    bits = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(subset) for weight in range(5) for subset in combinations(bits, weight)]
    )
    table = np.full((1 << _CHECK_BITS, 6), -1)
    next_slot = [0] * (1 << _CHECK_BITS)
    for error, syndrome in zip(errors.tolist(), _compute_syndromes(errors).tolist()):
        table[syndrome, next_slot[syndrome]] = error
        next_slot[syndrome] += 1
    return table
