"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in
at most two bits, one segment is equal in both and the next one differs in at
most two bits, so both share a key made of the equal segment and of a codeword
near the next one. Keys held by two fingerprints give a pair to verify. Under
keys held by more, no pairs are formed: the members meet at the words one bit
away from them, which two fingerprints share exactly if they differ in at most
two bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.components import connected
from paytide.llm.golay import near_codewords
from paytide.llm.staging import Stages, sliced
from paytide.sources.batches import map_batches

HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_DISTANCE = 2
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the bits of the XXH64 hashes of all word shingles, repeats included.

    Words are lower-cased in A-Z and separated by ASCII white space. A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - width] + 1]).tolist()
    stops, hashed = ends[width - 1:].tolist(), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        part = [hashed(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + BLOCK], stops[at:at + BLOCK])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.nonzero(2 * ones > len(starts))[0].tolist())


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed 64-bit integer) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in b.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"id": b.column("id"), "fingerprint": pa.array(prints.view(np.int64))})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "id long, fingerprint long")


def keyed(prints: DataFrame) -> DataFrame:
    """The rows of `prints` (fingerprint, rep), repeated for each key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = b.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            parts = [((words >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
            for i, same in enumerate(parts):
                row, index = near_codewords(parts[(i + 1) % len(parts)])
                yield pa.record_batch({"key": (i << 40) | (same[row] << 12) | index,
                                       "fingerprint": b.column("fingerprint").take(pa.array(row)),
                                       "rep": b.column("rep").take(pa.array(row))})

    return map_batches(prints.select("fingerprint", "rep"), run, "key long, fingerprint long, rep long")


def links(prints: DataFrame, stages: Stages, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints within `max_distance` bits, at most 2."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    member = F.struct("fingerprint", "rep")
    keys = stages.keep(
        keyed(prints).groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(member).alias("x"), F.max(member).alias("y"))
        .where("n > 1"), "keys")
    near = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_distance
    pairs = keys.where("n = 2").where(near).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))

    crowd = stages.keep(keyed(prints).join(keys.where("n > 2").select("key"), "key").select("fingerprint", "rep").distinct(),
                        "crowd")
    around = F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")
    balls = crowd.select("rep", "fingerprint", F.explode(around).alias("word"))
    own = F.min(F.when(F.col("word") == F.col("fingerprint"), F.col("rep")))
    centre = F.min("rep") if max_distance == 2 else own if max_distance == 1 else F.lit(None).cast("long")
    hubs = stages.keep(balls.groupBy("word").agg(F.count(F.lit(1)).alias("n"), centre.alias("hub"))
                       .where("n > 1 and hub is not null").select("word", "hub"), "hubs")
    stars = balls.join(hubs, "word").select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, shingle: int, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component) of every row of `docs`.

    `component` is the smallest id that can be reached over fingerprints that
    differ in at most `max_distance` bits. Null and empty texts have fingerprint
    0 and link like any other. Rows with a null id keep their row; they take
    part through the other rows of their fingerprint.
    """
    stages = Stages(docs.sparkSession)
    prints = stages.keep(fingerprints(docs, shingle, id_col, text_col), "prints")
    reps = stages.keep(prints.groupBy("fingerprint").agg(F.min("id").alias("rep")), "reps")
    roots = connected(links(reps.where("rep is not null"), stages, max_distance), stages)
    named = stages.keep(reps.join(roots, reps["rep"] == roots["node"], "left")
                        .select("fingerprint", F.coalesce("root", "rep").alias("component")), "named")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")
