"""Language identification by multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.llm.letters import SPACE, portions
from paytide.llm.staging import sliced
from paytide.sources.batches import map_batches

BUCKETS = 1 << 16
SMOOTHING = 0.1
SAMPLE_PER_LANGUAGE = 1500  # documents to learn from, on average
UNDETERMINED = "und"
FOREIGN = 3.0  # how far below its language's labelled texts a text's mean log probability per trigram shows another language
SPARED = 120.0  # log probability that a name, key or address may cost, so that it doesn't decide on a short text


def trigrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of every trigram with a letter in its middle."""
    for codes, starts, rows, cuts in portions(texts, overlap=2):
        mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
        counted = codes[1:-1] != SPACE
        counted[cuts - 3] = False  # the next part of the text counts these
        at, = np.nonzero(counted)
        yield rows[np.searchsorted(starts, at, "right") - 1], ((mixed[at] * np.uint32(0x27D4EB2F)) >> np.uint32(16)).astype(np.int64)


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict | None:
    """Every labelled language, with its log prior over all of `docs` and its log probabilities by bucket; None without labels.

    Priors count every labelled row; trigrams are counted by Spark over a
    sample that the hash of the id picks. The model lists only the buckets
    that a language has, from `starts` on, and one value for all others.
    `usual` is the mean log probability of a trigram that is left out itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    names = sorted(counts)
    share = F.create_map(*[F.lit(x) for k in names for x in (k, SAMPLE_PER_LANGUAGE / counts[k])])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {k: i for i, k in enumerate(names)}
        for b in sliced(batches, "text"):
            lang = np.array([place[x] for x in b.column("lang").to_pylist()])
            for row, bucket in trigrams(b.column("text").to_pylist()):
                keys, n = np.unique(lang[row] * BUCKETS + bucket, return_counts=True)
                yield pa.record_batch({"key": keys, "n": n})

    found = map_batches(sample.select("text", "lang"), count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, n = found["key"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(keys)
    lang, bucket, n = keys[order] // BUCKETS, keys[order] % BUCKETS, n[order]
    seen = np.bincount(lang, n, minlength=len(names))
    total = seen + SMOOTHING * BUCKETS
    usual = np.bincount(lang, n * np.log((n - 1 + SMOOTHING) / (total[lang] - 1)), minlength=len(names)) / np.maximum(1, seen)
    return {"names": names, "prior": np.log(np.array([counts[k] for k in names]) / sum(counts.values())), "usual": usual,
            "starts": np.searchsorted(lang, np.arange(len(names) + 1)), "buckets": bucket.astype(np.uint16),
            "logs": np.log((n + SMOOTHING) / total[lang]).astype(np.float32), "others": np.log(SMOOTHING / total).astype(np.float32)}


def weights(model: dict) -> Iterator[np.ndarray]:
    """The log probabilities of all buckets, language by language, in an array that the next one takes over."""
    full = np.empty(BUCKETS, np.float32)
    for others, start, stop in zip(model["others"], model["starts"], model["starts"][1:]):
        full.fill(others)
        full[model["buckets"][start:stop]] = model["logs"][start:stop]
        yield full


def identify(texts: list[str | None], model: dict | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The most probable language of each text, its probability among those learnt, and whether the text is too unlike it."""
    size = (len(texts), len(model["names"]) if model else 1)
    logs, seen = np.zeros(size), np.zeros(len(texts), np.int64)
    for row, bucket in trigrams(texts) if model else ():
        seen += np.bincount(row, minlength=len(texts))
        for i, by_bucket in enumerate(weights(model)):
            logs[:, i] += np.bincount(row, by_bucket[bucket], minlength=len(texts))
    if not model:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    logs += model["prior"]
    best = logs.argmax(axis=1)
    missing = seen * model["usual"][best] + model["prior"][best] - logs.max(axis=1)
    odds = np.exp(logs - logs.max(axis=1, keepdims=True))
    score = np.where(seen > 0, 1 / odds.sum(axis=1), 0.0)
    return [model["names"][i] if n else UNDETERMINED for i, n in zip(best, seen)], score, missing > FOREIGN * seen + SPARED


def predict(docs: DataFrame, model: dict | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, foreign) of every row; `und` with score 0 if the text is null or has no letter.

    `foreign` texts are most likely in a language without labelled texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches, "text"):
            names, score, foreign = identify(b.column("text").to_pylist(), shared.value)
            yield pa.record_batch({"id": b.column("id"), "lang_pred": pa.array(names, pa.string()), "score": score, "foreign": foreign})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "id long, lang_pred string, score double, foreign boolean")


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all ids, kept from learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))

