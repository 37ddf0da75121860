"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch of words with smallest period q that no neighbouring word
extends, at least four periods and six words long. Short periods are found by
comparing all words with those q places on. For longer ones, words are
numbered with what follows them: within a run, equal sequences of 2^s words
lie a multiple of its period apart if q <= 2^s. Window minima of their hashes
therefore recur at distance q, and pairs of equal minima are extended to runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.staging import sliced
from paytide.sources.batches import map_batches

PERIODS = 4  # that a run has at least
LEAST_WORDS = 6
SCANNED = 8  # longest period that is looked for at every word
STEP = 64  # words compared at first when a pair is extended


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the 64-bit numbers spread over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sliding(x: np.ndarray, width: int, extreme: np.ufunc) -> np.ndarray:
    """The least or greatest value of every window of `width` values, from running ones within blocks."""
    blocks = -(-len(x) // width)
    padded = np.concatenate([x, np.full(blocks * width - len(x), x[-1])]).reshape(blocks, width)
    ahead = extreme.accumulate(padded, axis=1).ravel()
    back = extreme.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(back[:len(x) - width + 1], ahead[width - 1:len(x)])


def recurring(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) from each minimum of a window to the next equal one."""
    if len(hashes) < 2 * width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = sliding(hashes, width, np.minimum)
    # A value is the least of some window if the greatest minimum of its windows equals it.
    edge = np.zeros(width - 1, hashes.dtype)
    places, = np.nonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    places = places[np.argsort(hashes[places], kind="stable")]
    same = hashes[places[1:]] == hashes[places[:-1]]
    return places[:-1][same], np.diff(places)[same]


def agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """How many values are equal from the start on."""
    at, step = 0, STEP
    while at < len(x):
        differ = x[at:at + step] != y[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(x)


def stretches(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of all runs, and of some again under a multiple of their period."""
    for q in range(1, SCANNED + 1):
        same = np.concatenate([[False], codes[q:] == codes[:-q], [False]])
        change, = np.nonzero(same[1:] != same[:-1])
        for start, stop in change.reshape(-1, 2)[np.diff(change)[::2] >= max(LEAST_WORDS, PERIODS * q) - q].tolist():
            yield start, stop - start + q, q
    hashes, reach = mixed(codes.astype(np.uint64) + np.uint64(1)), 1
    while PERIODS * (reach // 2 + 1) <= len(codes):
        if reach > SCANNED:
            places, periods = recurring(hashes, reach // 2 + 1)
            wanted = (periods > reach // 2) & (periods <= reach)
            order = np.lexsort((places[wanted], periods[wanted]))
            last, end = 0, 0
            for i, q in zip(places[wanted][order].tolist(), periods[wanted][order].tolist()):
                if q == last and i < end:
                    continue  # within the stretch just found
                start = i - agreeing(codes[:i][::-1], codes[q:i + q][::-1])
                last, end = q, i + agreeing(codes[i:-q], codes[i + q:])
                if end - start >= (PERIODS - 1) * q:
                    yield start, end - start + q, q
        if len(hashes) <= reach:
            return
        hashes, reach = mixed(hashes[:-reach] + mixed(hashes[reach:] ^ np.uint64(reach))), 2 * reach


def runs(codes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs by start, then period."""
    found = np.array(sorted(stretches(codes)), np.int64).reshape(-1, 3)
    repeated = np.zeros(len(found), bool)
    repeated[1:] = (found[1:, :2] == found[:-1, :2]).all(axis=1)  # the smallest period of a stretch comes first
    found = found[~repeated]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) of every row.

    `runs` lists each run's start, length and period in words, by start, then
    period. `collapsed` is the text with one period of every run, its words
    joined by single spaces. Words are parted by ASCII white space; a text that is null or
    has none counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches, "text"):
            split = pc.ascii_split_whitespace(pc.fill_null(b.column("text"), "").cast(pa.large_string()))
            words, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
            real = pc.greater(pc.binary_length(words), 0)
            words, row = words.filter(real), row[real.to_numpy(zero_copy_only=False)]
            # Texts lie side by side, each behind a number of its own that no word has.
            codes = words.dictionary_encode().indices.to_numpy().astype(np.int64) + b.num_rows
            at = np.arange(len(row)) + row + 1
            side = np.empty(len(row) + b.num_rows, np.int64)
            starts = np.searchsorted(row, np.arange(b.num_rows)) + np.arange(b.num_rows)
            side[starts], side[at] = np.arange(b.num_rows), codes
            found = runs(side)
            owner = np.searchsorted(starts, found[:, 0], "right") - 1
            change = np.zeros(len(side) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            kept = np.cumsum(change)[at] == 0
            ends = pa.array(np.searchsorted(row[kept], np.arange(b.num_rows + 1)), pa.int64())
            values = [found[:, 0] - starts[owner] - 1, found[:, 1], found[:, 2]]
            yield pa.record_batch({
                "id": b.column("id"),
                "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(b.num_rows + 1)), pa.int32()),
                                                 pa.StructArray.from_arrays([pa.array(v) for v in values], ["start", "length", "period"])),
                "collapsed": pc.binary_join(pa.LargeListArray.from_arrays(ends, words.filter(pa.array(kept))), pa.scalar(" ", pa.large_string())).cast(pa.string())})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest(runs: str = "runs") -> F.Column:
    """The run with the most periods, of equal ones the first; null without runs."""
    return F.reduce(F.col(runs), F.get(F.col(runs), F.lit(0)),
                    lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
