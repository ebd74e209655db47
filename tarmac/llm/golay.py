"""Codeword keys of 23-bit words under the binary Golay code [23, 12, 7].

Every word has all codewords within four differing bits as its keys: one key
when it lies within two bits of its codeword, six at three bits. The nearest
codeword of a word is within three bits of it and so within four of any word
that differs from it in one bit: two such words always share a key.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MOST_KEYS = 6


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of all 12-bit halves (low, high), and per syndrome the error patterns of at most four bits."""
    single = []
    for bit in range(LENGTH):
        rest = 1 << bit
        for high in range(LENGTH - 1, 10, -1):
            if rest >> high & 1:
                rest ^= GENERATOR << (high - 11)
        single.append(rest)
    halves = np.zeros((2, 4096), np.int32)
    for half in range(2):
        for bit in range(12 if half == 0 else 11):
            has = np.arange(4096) >> bit & 1 == 1
            halves[half, has] ^= single[12 * half + bit]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            found[syndrome].append(sum(1 << bit for bit in bits))
    patterns = np.full((2048, MOST_KEYS), -1, np.int32)
    for syndrome, errors in enumerate(found):
        patterns[syndrome, : len(errors)] = errors
    return halves, patterns


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the nearby codewords of each word, -1 where it has fewer than six."""
    halves, patterns = _tables()
    words = words.astype(np.int32)
    errors = patterns[halves[0, words & 4095] ^ halves[1, words >> 12]]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)
