"""Exact maximum inner product search with a ball tree in each shard of the vectors.

A ball bounds the inner product of a query with anything inside it. The search
goes down the tree, nearer bound first, and leaves out balls that can't reach
the query's current k-th score. That score is shared: a first pass searches one
shard for each block of queries, and all other shards start from what it found.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.llm.staging import Stages
from paytide.sources.batches import map_batches

LEAF = 256
SHARD_ROWS = 8192
QUERY_ROWS = 1024
SPLIT_QUERIES = 256  # fewer take the order that suits most of them
EXACT = 2.0 ** 53


def build(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A ball: centre, radius, and its vectors or two smaller balls."""
    centre = vectors.mean(axis=0)
    away = vectors - centre
    ball = {"centre": centre, "radius": math.sqrt((away ** 2).sum(axis=1).max())}
    if len(ids) <= LEAF or ball["radius"] == 0:
        return ball | {"ids": ids, "vectors": vectors}
    pole = away[(away ** 2).sum(axis=1).argmax()]
    order = np.argsort(away @ pole, kind="stable")
    halves = order[: len(ids) // 2], order[len(ids) // 2:]
    return ball | {"halves": [build(ids[h], vectors[h]) for h in halves]}


class Best:
    """The k best (score, id) of each query so far, and the score that a candidate must reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.vectors, self.floor, self.k = ids, vectors, floor.copy(), k
        self.norms = np.sqrt((vectors ** 2).sum(axis=1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.near = np.zeros((len(ids), k), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = inner(self.vectors[queries], vectors).astype(float)
        scores[self.ids[queries, None] == ids] = -np.inf
        hit = scores.max(axis=1) >= self.floor[queries]
        queries, scores = queries[hit], scores[hit]
        floor = self.floor[queries]
        if len(ids) > self.k:
            floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        held = self.scores[queries] > -np.inf
        q = np.concatenate([np.nonzero(held)[0], row])
        s = np.concatenate([self.scores[queries][held], scores[row, column]])
        i = np.concatenate([self.near[queries][held], ids[column]])
        order = np.lexsort((i, -s, q))
        q, s, i = q[order], s[order], i[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        kept = rank < self.k
        self.scores[queries[q[kept]], rank[kept]] = s[kept]
        self.near[queries[q[kept]], rank[kept]] = i[kept]
        self.floor[queries] = np.maximum(self.floor[queries], self.scores[queries, -1])

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of queries, with the scores and ids found for them."""
        q, rank = np.nonzero(self.scores > -np.inf)
        return q, self.scores[q, rank].astype(np.int64), self.near[q, rank]

    def search(self, ball: dict, queries: np.ndarray) -> None:
        if "ids" in ball:
            return self.offer(queries, ball["ids"], ball["vectors"])
        bound = np.stack([self.vectors[queries] @ h["centre"] + self.norms[queries] * h["radius"] for h in ball["halves"]])
        bound += 1e-9 * (np.abs(bound) + 1)  # for rounding
        nearer = bound[1] > bound[0]
        groups = [nearer, ~nearer] if len(queries) > SPLIT_QUERIES else [np.full(len(queries), True)]
        for mine in groups:
            first = int(2 * nearer[mine].sum() > mine.sum())
            for half in (first, 1 - first):
                left = queries[mine & (bound[half] >= self.floor[queries])]
                if len(left):
                    self.search(ball["halves"][half], left)


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products: in doubles while they are exact there, else in 64-bit integers."""
    size = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1])
    return a @ b.T if size < EXACT else a.astype(np.int64) @ b.T.astype(np.int64)


def blocks(vectors: DataFrame, name: str, rows: int) -> DataFrame:
    """(name, ids, data): vectors of equal length in blocks of about `rows`, numbered from 0."""
    n = max(1, math.ceil(vectors.count() / rows))

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        width = len(table["v"][0])
        made = np.asarray(table["v"].combine_chunks().flatten(), float).reshape(-1, width)
        ids = table["id"].to_numpy()
        return pa.table({name: [key[0].as_py()], "width": pa.array([width], pa.int64()), "data": [pickle.dumps((ids, made))]})

    return (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).cast("long").alias(name), F.size("v").cast("long").alias("width"))
            .applyInArrow(gather, f"{name} long, width long, data binary"))


def top_products(rows: DataFrame, is_query: str, k: int = 20, scale: int = 64,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the `k` rows with the largest inner product for each query.

    Components become floor(scale * x). `is_query` is a condition on `id`; a
    query is no candidate of its own, equal scores go to the smaller id. Rows
    whose id or vector is null, or whose vector is empty or holds null, infinite
    or NaN components, take no part; vectors are compared with those of their length.
    """
    spark, stages = rows.sparkSession, Stages(rows.sparkSession)
    usable = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stages.keep(
        rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("e"))
        .where("id is not null and size(e) > 0").where(usable)
        .select("id", F.transform("e", lambda x: F.floor(x * F.lit(float(scale))).cast("double")).alias("v")), "vectors")

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.set_column(2, "data", pa.array([pickle.dumps(build(*pickle.loads(x))) for x in b.column("data").to_pylist()],
                                                   pa.binary()))

    trees = stages.keep(map_batches(blocks(vectors, "shard", SHARD_ROWS), plant, "shard long, width long, data binary")
                        .withColumnRenamed("data", "tree"), "trees")
    shards = trees.agg(F.coalesce(F.max("shard"), F.lit(-1)) + 1).first()[0]
    asked = stages.keep(blocks(vectors.where(is_query), "block", QUERY_ROWS), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = tree = None
        for r in (row for b in batches for i in range(b.num_rows) for row in b.slice(i, 1).to_pylist()):
            if r["block"] is None:
                place, tree = (r["shard"], r["width"]), pickle.loads(r["data"])
            elif place == (r["shard"], r["width"]):
                ids, wanted = pickle.loads(r["data"])
                floor = np.full(len(ids), -np.inf)
                if r["floors"]:
                    known = dict(zip(r["floors"][0]["ids"], r["floors"][0]["scores"]))
                    floor = np.array([known.get(i, -np.inf) for i in ids.tolist()])
                best = Best(ids, wanted, floor, k)
                best.search(tree, np.arange(len(ids)))
                q, s, i = best.result()
                yield pa.record_batch({"block": pa.array([r["block"]] * len(q), pa.int64()), "width": pa.array([r["width"]] * len(q), pa.int64()),
                                       "query_id": ids[q], "id": i, "score": s})

    def searched(asked: DataFrame) -> DataFrame:
        """Send each block of queries to the tree of its shard, which is read once, ahead of them."""
        both = asked.unionByName(trees.withColumnRenamed("tree", "data"), allowMissingColumns=True)
        return map_batches(both.select("shard", "width", "block", "data", "floors").repartitionById(max(1, shards), F.col("shard").cast("int"))
                           .sortWithinPartitions("width", F.asc_nulls_first("block")), search,
                           "block long, width long, query_id long, id long, score long")

    none = F.lit(None).cast("array<struct<ids: array<long>, scores: array<long>>>")
    home = asked.withColumn("shard", F.pmod("block", F.lit(max(1, shards))))
    first = stages.keep(searched(home.withColumn("floors", none)), "first")
    kth = (first.groupBy("block", "width", "query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("s")).where(F.col("n") >= k)
           .groupBy("block", "width").agg(F.collect_list(F.struct("query_id", "s")).alias("x"))  # at most one block of queries
           .select("block", "width", F.array(F.struct(F.col("x.query_id").alias("ids"), F.col("x.s").alias("scores"))).alias("floors")))
    others = (asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(1, shards) - 1))))
              .where(F.col("shard") != F.pmod("block", F.lit(max(1, shards)))).join(kth, ["block", "width"], "left"))
    found = first.unionByName(searched(others))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", ranked.alias("rank"), "id", "score").where(F.col("rank") <= k)
