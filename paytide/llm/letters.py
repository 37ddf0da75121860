"""Texts as arrays of folded code points, and hashes of all their words at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

PORTION = 1 << 20  # characters of one text held as arrays at a time
TOGETHER = 1 << 17  # the same for texts side by side; workers are reused and keep the memory that they once needed
SPACE = 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@cache
def folding() -> np.ndarray:
    """The lower-case letter of every letter, and a space for every other character."""
    lower = ((chr(i), chr(i).lower()) for i in range(0x110000))
    return np.fromiter((ord(low) if c.isalpha() and len(low) == 1 else ord(c) if c.isalpha() else SPACE for c, low in lower), np.uint32)


def powers(factor: np.uint64, n: int) -> np.ndarray:
    """The first `n` powers of `factor`, from the zeroth on."""
    out = np.full(n, factor)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def portions(texts: list[str | None], overlap: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(codes, starts, rows, cuts): folded texts side by side, where each part starts, the text it is from, and
    where those parts end whose text goes on.

    Every part ends with a space of its own. Texts longer than a portion are cut
    at a space if they have one there; the next part repeats `overlap` characters.
    """
    parts, rows, more, held = [], [], [], 0

    def folded() -> tuple[np.ndarray, ...]:
        codes = folding()[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
        stops = np.cumsum([*map(len, parts)])
        return codes, stops - [*map(len, parts)], np.array(rows), stops[np.array(more)]

    for row, text in enumerate(texts):
        text, at = f" {text or ''} ", 0
        while at < len(text):
            stop = len(text) if len(text) - at <= PORTION else text.rfind(" ", at + 1, at + PORTION)
            stop = stop if stop > at else at + PORTION
            if parts and (more[-1] or held + stop - at > TOGETHER):
                yield folded()
                parts, rows, more, held = [], [], [], 0
            parts.append(text[at:stop + overlap] + " ")
            rows.append(row)
            more.append(stop < len(text))
            held += len(parts[-1])
            at = stop
    if parts:
        yield folded()


def word_prefixes(codes: np.ndarray, lengths: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, hashes) of every whole word, then of the first letters of every longer word, by length.

    A word's hash is a sum of its letters times powers of an odd factor; sums up
    to each place, less those before the word, give all of them at once.
    """
    letter = np.concatenate([[False], codes != SPACE, [False]])
    starts, = np.nonzero(letter[1:] & ~letter[:-1])
    stops, = np.nonzero(~letter[1:] & letter[:-1])
    down = powers(INVERSE, len(codes) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers(FACTOR, len(codes)), dtype=np.uint64)])
    yield starts, (total[stops] - total[starts]) * down[starts]
    for n in lengths:
        long = starts[stops - starts > n]
        yield long, (total[long + n] - total[long]) * down[long] ^ np.uint64(n << 56)
