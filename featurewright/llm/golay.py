"""Keys from the binary Golay code [23, 12, 7] for 16-bit words.

The code is perfect: every 23-bit word lies within three bits of exactly one of its 4096
codewords, which gives the word a 12-bit index. Two words that differ in a single bit may
still fall to different codewords, so a word gets the index of every codeword that the word
itself or one of its one-bit neighbours decodes to. There are six at most, and words that
differ in one bit (or in two) always share one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, a generator of the code.
GENERATOR = 0b110001110101
WORD_BITS = 16
MAX_KEYS = 6


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word, read as a polynomial, by the generator."""
    rest = words.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ np.uint32(GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each syndrome, the one pattern of up to three wrong bits that causes it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)], np.uint32)
    table = np.zeros(1 << 11, np.uint32)
    table[_syndromes(patterns)] = patterns
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit word."""
    return (words.astype(np.uint32) ^ _errors()[_syndromes(words)]) >> 11


@lru_cache(maxsize=1)
def key_table() -> np.ndarray:
    """Row w holds the keys of the 16-bit word w, padded with -1 to six columns."""
    words = np.arange(1 << WORD_BITS, dtype=np.uint32) << 7
    near = [codeword_index(words)] + [codeword_index(words ^ np.uint32(1 << (7 + b))) for b in range(WORD_BITS)]
    keys = np.sort(np.stack(near, axis=1).astype(np.int32), axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return -np.sort(-keys, axis=1)[:, :MAX_KEYS]
