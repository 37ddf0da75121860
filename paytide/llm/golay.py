"""The perfect binary Golay code of length 23 as a fuzzy hash.

Every 23-bit word lies within three bits of exactly one codeword. Words that
differ in at most two bits have a word between them that differs from each in
at most one bit, so the codewords decoded from a word and from its 23
neighbours include one in common. A word has one such codeword, or six.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of each byte of a word, and the error pattern of each remainder."""
    bit = []
    for i in range(LENGTH + 1):
        r = 1 << i
        while r.bit_length() > CHECK_BITS:
            r ^= GENERATOR << (r.bit_length() - GENERATOR.bit_length())
        bit.append(r)
    rest = np.zeros((3, 256), np.int64)
    for part in range(3):
        for i in range(8):
            rest[part, (np.arange(256) >> i) & 1 == 1] ^= bit[8 * part + i]
    error = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(4):
        for places in combinations(range(LENGTH), weight):
            r = 0
            for i in places:
                r ^= bit[i]
            error[r] = sum(1 << i for i in places)
    return rest, error


def decode(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each word."""
    rest, error = _tables()
    remainder = rest[0, words & 255] ^ rest[1, (words >> 8) & 255] ^ rest[2, words >> 16]
    return (words ^ error[remainder]) >> CHECK_BITS


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in `words`, index) of each codeword shared with any word at most two bits away."""
    flips = np.concatenate([[0], 1 << np.arange(LENGTH)])
    found = np.sort(decode(words[:, None] ^ flips), axis=1)
    first = np.ones(found.shape, bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(first)[0], found[first]
