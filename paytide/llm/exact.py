"""Exact duplicates by composable polynomial fingerprints, confirmed chunk by chunk.

A text's fingerprint is its value as a number in four bases, modulo a prime.
Chunks are hashed independently, and neighbouring hashes combine by shifting
the left one by the length of the right one, so a text of any length takes a
logarithmic number of steps. Texts with equal fingerprints are then compared
with the first of them in chunks; any that differ are compared among
themselves, until every group holds one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.staging import Stages, sliced
from paytide.sources.batches import map_batches

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
PRIME = 2**31 - 1
BASES = (1_000_003, 16_777_619, 69_069_069, 1_103_515_245)
HASHED_CHUNK = 1024  # bytes; keeps every sum of a chunk exact in a double
COMPARED_CHUNK = 1 << 18
FILTER_BITS = 1 << 23
KEY = ["f1", "f2", "n_bytes"]


def normalized(text: str | None) -> bytes:
    """The text in UTF-8 without ASCII white space."""
    return (text or "").encode().translate(None, WHITE_SPACE)


def combine(left: np.ndarray, right: np.ndarray, shift: np.ndarray, prime: int = PRIME) -> np.ndarray:
    """Hashes of joined texts; `shift` holds the bases to the power of the right text's length."""
    return (left * shift + right) % prime


def polynomial(texts: list[bytes], bases: tuple[int, ...] = BASES, prime: int = PRIME) -> np.ndarray:
    """One row for each text, with its hash in each base."""
    powers = np.array([[pow(b, i, prime) for b in bases] for i in reversed(range(HASHED_CHUNK))], float)
    joined = b"".join(b"\0" * (-len(t) % HASHED_CHUNK) + t for t in texts)
    chunks = np.frombuffer(joined, np.uint8).reshape(-1, HASHED_CHUNK)
    hashed = np.concatenate([np.zeros((0, len(bases)), np.int64), *[
        (chunks[i:i + 4096].astype(float) @ powers % prime).astype(np.int64) for i in range(0, len(chunks), 4096)]])
    whole = np.array([pow(b, HASHED_CHUNK, prime) for b in bases], np.int64)
    out, at = np.zeros((len(texts), len(bases)), np.int64), 0
    for i, text in enumerate(texts):
        n = -(-len(text) // HASHED_CHUNK)
        part, shift, at = hashed[at:at + n], whole, at + n
        while len(part) > 1:
            if len(part) % 2:
                part = np.concatenate([np.zeros((1, len(bases)), np.int64), part])
            part, shift = combine(part[::2], part[1::2], shift, prime), shift * shift % prime
        out[i] = part[0] if len(part) else 0
    return out


def keys_of(texts: list[bytes], bases: tuple[int, ...], prime: int) -> dict[str, np.ndarray]:
    h = polynomial(texts, bases, prime)
    return {"f1": (h[:, 0] << 31) | h[:, 1], "f2": (h[:, 2] << 31) | h[:, 3],
            "n_bytes": np.array([len(t) for t in texts], np.int64)}


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bases: tuple[int, ...] = BASES, prime: int = PRIME) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row of `docs`.

    Texts are equal if they are after the removal of ASCII white space; null
    counts as empty. Of equal texts the one with the most code points stays, then
    the smallest id. A row with a null id stays and is a group of its own. Rows
    that repeat both id and text share one fate. Fewer or smaller `bases` only
    mean more comparisons.
    """
    spark, stages = docs.sparkSession, Stages(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches, "text"):
            texts = b.column("text").to_pylist()
            plain = [normalized(t) for t in texts]
            yield pa.record_batch({"id": b.column("id"), **keys_of(plain, bases, prime),
                                   "n_chars": pa.array([len(t or "") for t in texts], pa.int64()),
                                   "text_sha256": [hashlib.sha256(t).hexdigest() for t in plain]})

    prints = stages.keep(map_batches(
        rows, fingerprint, "id long, f1 long, f2 long, n_bytes long, n_chars long, text_sha256 string"), "prints")
    firsts = stages.keep(prints.where("id is not null").groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
                         .where("n > 1").drop("n"), "firsts-0")

    # A bitmap of fixed size tells most texts without a partner before their text is sent anywhere.
    place = F.pmod("f1", F.lit(FILTER_BITS)) + 1
    maps = firsts.groupBy(F.bitmap_bucket_number(place).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("m"))
    held = {r["k"]: bytes(r["m"]) for r in maps.collect()}
    seen = spark.sparkContext.broadcast(b"".join(held.get(k + 1, bytes(4096)) for k in range(FILTER_BITS >> 15)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(seen.value, np.uint8)
        for b in sliced(batches, "text"):
            plain = [normalized(t) for t in b.column("text").to_pylist()]
            keys, ids = keys_of(plain, bases, prime), b.column("id").to_pylist()
            spot = keys["f1"] % FILTER_BITS
            for i in np.nonzero(marks[spot >> 3] >> (spot & 7) & 1)[0]:
                parts = [plain[i][at:at + COMPARED_CHUNK] for at in range(0, max(1, len(plain[i])), COMPARED_CHUNK)]
                yield pa.record_batch({"id": pa.array([ids[i]] * len(parts), pa.int64()),
                                       **{k: np.repeat(v[i:i + 1], len(parts)) for k, v in keys.items()},
                                       "no": np.arange(len(parts)), "data": pa.array(parts, pa.binary())})

    chunks = stages.keep(map_batches(rows.where("id is not null"), cut,
                                     "id long, f1 long, f2 long, n_bytes long, no long, data binary"), "chunks-0")
    groups, turn = [], 0
    while True:
        heads = stages.keep(chunks.join(firsts, KEY).where("id = first").select(*KEY, "no", "first", F.col("data").alias("head"))
                            .dropDuplicates([*KEY, "no"]), f"heads-{turn}")
        judged, found = stages.measured(
            chunks.join(heads, [*KEY, "no"]).groupBy(*KEY, "id", "first").agg(F.min(F.col("data") == F.col("head")).alias("same")),
            f"judged-{turn}", other=F.count_if(~F.col("same")))
        groups.append(judged.where("same").select(*KEY, "id", "first"))
        if not found["other"]:
            break
        turn += 1
        others = judged.where("not same").select(*KEY, "id")
        firsts = stages.keep(others.groupBy(KEY).agg(F.min("id").alias("first")), f"firsts-{turn}")
        chunks = stages.keep(chunks.join(others, [*KEY, "id"], "left_semi"), f"chunks-{turn}")

    members = stages.keep(prints.join(reduce(DataFrame.unionByName, groups), [*KEY, "id"])
                          .select("id", *KEY, "first", "n_chars"), "members")
    best = stages.keep(members.groupBy("first").agg(F.max(F.struct("n_chars", -F.col("id"))).alias("best"),
                                                    F.count(F.lit(1)).alias("group_size")), "best")
    fate = stages.keep(members.select("id", *KEY, "first").distinct().join(best, "first")
                       .select("id", *KEY, (-F.col("best.col2")).alias("keep_id"), "group_size"), "fate")
    return (prints.join(fate, ["id", *KEY], "left")
            .select("id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept"), "text_sha256"))
