"""Toxicity categories by a classifier chain over words and beginnings of words.

The categories are predicted one after the other. Each linear model sees the
text's features and the probabilities of the earlier categories. In training
these come from models that did not see the document, so later models learn
from them as they will be in use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.letters import portions, word_prefixes
from paytide.llm.staging import Stages, sliced
from paytide.sources.batches import map_batches

SAMPLE_ROWS = 16_000  # labelled documents to learn from, on average
FEATURES = 192  # for each category
LEAST_DOCS = 4
PREFIXES = range(4, 9)
FOLDS = 4
RIDGE = 1.0


def features(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, hash) of the words and word beginnings of each text; only the sorted `wanted` ones if given."""
    rows_found, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    if wanted is not None:
        likely = np.zeros(1 << 16, bool)
        likely[wanted & np.uint64(0xFFFF)] = True
    for codes, starts, rows, _ in portions(texts, overlap=0):
        for at, hashes in word_prefixes(codes, PREFIXES):
            if wanted is not None:
                near = likely[hashes & np.uint64(0xFFFF)]
                near[near] = np.isin(hashes[near], wanted)
                at, hashes = at[near], hashes[near]
            rows_found.append(rows[np.searchsorted(starts, at, "right") - 1])
            found.append(hashes)
    row, hashes = np.concatenate(rows_found), np.concatenate(found)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[first], hashes[first]


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalized logistic regression, the last one for the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1] - 1, RIDGE), 1e-3)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def fit_chain(x: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """One model for each column of `labels`; rows take turns in being left out."""
    models, fold = [], np.arange(len(x)) % FOLDS
    for y in labels.T:
        models.append(logistic(x, y))
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            unseen[fold == k] = probability(x[fold == k], logistic(x[fold != k], y[fold != k]))
        x = np.column_stack([x, unseen])
    return models


def learn(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> dict:
    """A chain over the 0/1 columns `categories` of `labels`, in their order.

    A hash of the id picks the labelled documents to learn from. Spark counts
    their features; the driver gets the selected ones of this sample.
    """
    stages = Stages(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("long").alias(f"y{i}") for i, c in enumerate(categories)]).dropna()
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20) < share).dropDuplicates(["id"])
    ys = [f"y{i}" for i in range(len(categories))]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches, "text"):
            row, hashes = features(b.column("text").to_pylist())
            yield pa.record_batch({"id": b.column("id").take(pa.array(row)), "h": hashes.view(np.int64),
                                   **{y: b.column(y).take(pa.array(row)) for y in ys}})

    sample = stages.keep(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id"), "sample")
    n, *positive = sample.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(y), F.lit(0)) for y in ys]).first()
    held = stages.keep(map_batches(sample, collect, "id long, h long, " + ", ".join(f"{y} long" for y in ys)), "features")
    counts = stages.keep(held.groupBy("h").agg(F.count(F.lit(1)).alias("n"), *[F.sum(y).alias(y) for y in ys])
                         .where((F.col("n") >= LEAST_DOCS) & (F.col("n") < n)), "counts")
    wanted: set[int] = set()
    for y, p in zip(ys, positive):
        surprise = F.pow(F.col(y) * n - F.col("n") * p, 2) / (F.col("n") * (n - F.col("n")))  # chi-squared but for a factor
        wanted |= {r["h"] for r in counts.orderBy(surprise.desc(), "h").limit(FEATURES).select("h").collect()}
    chosen = np.sort(np.array(sorted(wanted), np.int64).view(np.uint64))
    seen = held.where(F.col("h").isin(sorted(wanted))).groupBy("id").agg(F.collect_list("h").alias("hs"))  # at most all selected
    rows = sample.select("id", *ys).join(seen, "id", "left").orderBy("id").toArrow()
    x = np.zeros((len(rows), len(chosen)))
    for i, hs in enumerate(rows["hs"].to_pylist()):
        x[i, np.searchsorted(chosen, np.array(hs or [], np.int64).view(np.uint64))] = 1
    y = np.column_stack([rows[c].to_numpy() for c in ys]).astype(float)
    return {"features": chosen, "models": fit_chain(x, y), "categories": categories}


def score(texts: list[str | None], model: dict) -> list[np.ndarray]:
    """Probability of each category for each text."""
    row, hashes = features(texts, model["features"])
    x = np.zeros((len(texts), len(model["features"])))
    x[row, np.searchsorted(model["features"], hashes)] = 1
    out = []
    for w in model["models"]:
        out.append(probability(x, w))
        x = np.column_stack([x, out[-1]])
    return out


def predict(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, then `p_<category>` for each category) of every row; null and empty texts have the probabilities of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"p_{c}" for c in model["categories"]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches, "text"):
            yield pa.record_batch({"id": b.column("id"), **dict(zip(names, score(b.column("text").to_pylist(), shared.value)))})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "id long, " + ", ".join(f"`{c}` double" for c in names))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, p_low_quality, p_toxic, toxic) of every document, learnt from `labels` (doc_id, quality, toxic).

    Low quality comes first in the chain. Without labels of both kinds nothing is toxic.
    """
    marks = labels.withColumn("low_quality", 1 - F.col("quality"))
    found = predict(docs, learn(docs, marks, ["low_quality", "toxic"]))
    return found.select(F.col("id").alias("doc_id"), "p_low_quality", "p_toxic", (F.col("p_toxic") >= threshold).alias("toxic"))
