"""Concatenate token sequences and cut them into windows of fixed length.

The first pass tokenizes every document once and stores its ids with their
place in the partition. Prefix sums over the partitions' totals turn those
places into global ones. The second pass cuts each document where it crosses a
window; what lies at a boundary becomes one record on either side. Only the
last window can hold padding.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paytide.llm.staging import Stages, sliced
from paytide.sources.batches import map_batches

#: How byte-level vocabularies split a text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level BPE vocabulary in the format of the tokenizers library.

    Such a file writes every byte as a printable character: printable Latin-1
    characters stand for themselves, the rest are numbered from 256.
    """
    spec = json.loads(tokenizer_json)
    splits = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or (splits.get("type"), splits.get("add_prefix_space"), splits.get("use_regex", True)) != ("ByteLevel", False, True):
        raise ValueError("only byte-level vocabularies without normalization and with the usual splitting are supported")
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Text to ids, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``; one is kept per worker."""
    fast, slow = byte_level_encoding(tokenizer_json), cache(lambda: Tokenizer.from_str(tokenizer_json))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its splitter gives up on white space of some hundred thousand characters
            return np.array(slow().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, part, start, ids) of every row: its ids as little-endian integers, and where they start in their partition."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, at = encoder(spec.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        for b in sliced(batches, "text"):
            ids, starts = [], []
            for text in b.column("text").to_pylist():
                found = np.append(encode(text or ""), end).astype("<u4")
                ids.append(found.tobytes())
                starts.append(at)
                at += len(found)
            yield pa.record_batch({"id": b.column("id"), "part": np.full(len(ids), part), "start": pa.array(starts, pa.int64()),
                                   "ids": pa.array(ids, pa.binary())})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "id long, part long, start long, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, ids, doc_tokens, sequence_id, offset) of every piece of every document.

    A document is its ids and `end_id`; null counts as empty. `start` counts the
    ids before the piece in its document, `offset` those before it in its
    sequence; `ids` holds unsigned 32-bit little-endian integers.
    """
    tokens = Stages(docs.sparkSession).keep(tokenized(docs, tokenizer_path, end_id, id_col, text_col), "tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each input partition.
    firsts = (tokens.groupBy("part").agg(F.max(F.col("start") + F.octet_length("ids") / 4).cast("long").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches, "ids"):
            out = []
            for doc, at, ids in zip(*(b.column(c).to_pylist() for c in ("id", "at", "ids"))):
                n, start = len(ids) // 4, 0
                while start < n:
                    sequence, offset = divmod(at + start, window)
                    stop = min(n, start + window - offset)
                    out.append((doc, start, ids[4 * start:4 * stop], n, sequence, offset))
                    start = stop
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    placed = tokens.join(F.broadcast(firsts), "part").select("id", (F.col("first") + F.col("start")).alias("at"), "ids")
    return map_batches(placed, cut, "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids) with the ids of each window, joined in order; the last one may be shorter."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("p"))
            .select("sequence_id", F.expr("aggregate(p, X'', (a, x) -> a || x.ids)").alias("ids")))
