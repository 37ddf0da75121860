"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut a text's bytes, each in its own way. Two pointers pass over
the tokens of a text, and the one whose token ends first moves on. One vector
holds the pointers of all texts of a batch, so that each step moves them all.
Tokens that share bytes are linked; where both end, a group of tokens ends.

Counts over the whole corpus need no list of all links: each batch numbers its
pairs of ids, and only these dictionaries are joined with the corpus' counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Tokenizer

from paytide.llm.packing import byte_level_encoding
from paytide.llm.staging import Stages, sliced
from paytide.sources.batches import map_batches

LANE = 512  # tokens of the first tokenizer that one pair of pointers passes; longer texts have several
SPACE = "▁"


class ByteLevel:
    """A byte-level vocabulary in the format of the tokenizers library, which reads the text behind a space."""

    def __init__(self, tokenizer_json: str):
        self.fast, self.spec = byte_level_encoding(tokenizer_json), tokenizer_json
        self.size = self.fast.n_vocab
        self.lengths = np.zeros(self.size, np.int32)
        for i, token in enumerate(self.fast.token_byte_values()):
            self.lengths[self.fast.encode_single_token(token)] = len(token)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, none for an empty one or if they don't give back its bytes."""
        return [self._ids(" " + t) if t else np.zeros(0, np.uint32) for t in texts]

    def _ids(self, text: str) -> np.ndarray:
        try:
            ids = self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its splitter gives up on white space of some hundred thousand characters
            slow = Tokenizer.from_str(self.spec)
            slow.encode_special_tokens = True
            ids = np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return ids if self.fast.decode_bytes(ids.tolist()) == text.encode() else ids[:0]


class Pieces:
    """A sentencepiece vocabulary, which puts a space before the text itself."""

    def __init__(self, proto: bytes):
        kinds = model_pb2.ModelProto.SentencePiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        pieces = model_pb2.ModelProto.FromString(proto).pieces
        self.bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode() for p in pieces]
        self.size = len(pieces)
        self.lengths = np.array([*map(len, self.bytes)], np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, none for an empty one or if they don't give back its bytes."""
        found = self.library.encode(texts, num_threads=1)
        return [np.array(ids if b"".join(map(self.bytes.__getitem__, ids)) == b" " + t.encode() else [], np.uint32)
                for t, ids in zip(texts, found)]


@lru_cache(maxsize=1)
def tokenizers(tokenizer_json: str, proto: bytes) -> tuple[ByteLevel, Pieces, np.ndarray]:
    """Both tokenizers, and every id as text with what can follow it in a list of groups."""
    a, b = ByteLevel(tokenizer_json), Pieces(proto)
    written = [f"{i}{end}" for size, ends in ((a.size, ",|"), (b.size, ",;")) for end in ends for i in range(size)]
    return a, b, np.array(written, object)


def merge(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(i, j, last) of all links in their order, where `last` marks those at whose end both tokens end.

    `a_ends` and `b_ends` are the byte offsets at which the tokens of all texts
    end, side by side. Each text, a span of `starts` and `stops` among the first
    ones, gets a pair of pointers for every `LANE` tokens; a pair is dropped when it is through.
    """
    lanes = -(-(stops - starts) // LANE)
    i = np.repeat(starts, lanes) + LANE * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    stop = np.minimum(i + LANE, np.repeat(stops, lanes))
    j = np.searchsorted(b_ends, np.where(i > 0, a_ends[i - 1], 0), "right")
    links, cuts = [(i[:0], j[:0])], [np.zeros(0, bool)]
    while len(i):
        a, b = a_ends[i], b_ends[j]
        links.append((i, j))
        cuts.append(a == b)
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    i, j = (np.concatenate(x) for x in zip(*links))
    order = np.argsort(i + j)  # every step raises the sum
    return i[order], j[order], np.concatenate(cuts)[order]


def written_groups(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, names: np.ndarray, a_size: int, b_size: int) -> list[str]:
    """The ids of both sides, group by group, each with the character behind it.

    A group's last tokens are those at `a_last` and `b_last`.
    """
    a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
    code = np.zeros(len(a) + len(b), np.int64)
    code[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]] = a + a_size * np.isin(np.arange(len(a)), a_last, kind="table")
    code[np.arange(len(b)) + a_last[b_group] + 1] = b + 2 * a_size + b_size * np.isin(np.arange(len(b)), b_last, kind="table")
    return names[code].tolist()


def align(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, with how the tokens of the two tokenizers lie over each other.

    `n_a` and `n_b` are its tokens, `n_groups` the shortest stretches that both
    cut alike, `n_links` the pairs of tokens that share bytes, and `groups` the ids
    as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that either
    tokenizer can't give back, has no tokens. `pairs` and `times` tell how often
    each pair of ids is linked, by its place in the `dictionary` of the document's
    `block`: the first row of a block holds it, with the number of documents that hold each pair.
    """
    with open(tokenizer_path, encoding="utf-8") as f, open(model_path, "rb") as g:
        spec = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two, names = tokenizers(*spec.value)
        for n, batch in enumerate(sliced(batches, "text")):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            a, b = one.encode(texts), two.encode(texts)
            both = [len(x) > 0 and len(y) > 0 for x, y in zip(a, b)]
            a, b = ([x if ok else x[:0] for x, ok in zip(side, both)] for side in (a, b))
            a_stops, b_stops = np.cumsum([*map(len, a)]), np.cumsum([*map(len, b)])
            a_starts, b_starts = np.concatenate([[0], a_stops[:-1]]), np.concatenate([[0], b_stops[:-1]])
            a, b = np.concatenate(a), np.concatenate(b)
            i, j, last = merge(np.cumsum(one.lengths[a], dtype=np.int64), np.cumsum(two.lengths[b], dtype=np.int64), a_starts, a_stops)
            doc = np.searchsorted(a_stops, i, "right")
            pieces = written_groups(a, b, i[last], j[last], names, one.size, two.size)
            bounds = np.concatenate([[0], a_stops + b_stops]).tolist()
            linked = a[i].astype(np.int64) * two.size + b[j]
            every = one.size * two.size
            held, times = np.unique(doc * every + linked, return_counts=True)
            pairs, documents = np.unique(held % every, return_counts=True)
            ends = pa.array(np.searchsorted(held, np.arange(len(texts) + 1) * every), pa.int32())
            whole = pa.ListArray.from_arrays(pa.array([0, len(pairs)] + [len(pairs)] * (len(texts) - 1), pa.int32()),
                                             pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (pairs // two.size, pairs % two.size, documents)],
                                                                        ["first", "second", "documents"]))
            yield pa.record_batch({
                "block": np.full(len(texts), TaskContext.get().partitionId() << 32 | n), "id": batch.column("id"),
                "n_a": a_stops - a_starts, "n_b": b_stops - b_starts,
                "n_groups": np.bincount(doc[last], minlength=len(texts)), "n_links": np.bincount(doc, minlength=len(texts)),
                "groups": pa.array(["".join(pieces[x:y])[:-1] for x, y in zip(bounds, bounds[1:])], pa.string()),
                "pairs": pa.ListArray.from_arrays(ends, pa.array(np.searchsorted(pairs, held % every), pa.int32())),
                "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())), "dictionary": whole})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                  "pairs array<int>, times array<int>, dictionary array<struct<first: long, second: long, documents: long>>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """`aligned` with `n_best` and `count_sum` in place of its pairs.

    A pair of ids counts the documents of the corpus that hold it linked.
    `count_sum` adds up the counts of a document's links; `n_best` are its links
    whose count no other pair with the same first id exceeds.
    """
    stored = Stages(aligned.sparkSession).keep(aligned, "aligned")
    listed = stored.select("block", F.posexplode("dictionary").alias("place", "entry")).select("block", "place", "entry.*")
    counts = listed.groupBy("first", "second").agg(F.sum("documents").alias("n"))
    best = counts.groupBy("first").agg(F.max("n").alias("most"))  # at most one row for each id of the first tokenizer
    rated = counts.join(F.broadcast(best), "first").select("first", "second", "n", (F.col("n") == F.col("most")).alias("best"))
    counted = listed.join(rated, ["first", "second"]).select(F.col("block").alias("of"), "place", "n", "best")
    kept = [c for c in stored.columns if c not in ("block", "pairs", "times", "dictionary")]

    def add(docs: pa.Table, dictionary: pa.Table) -> pa.Table:
        n, best = np.zeros(len(dictionary), np.int64), np.zeros(len(dictionary), bool)
        place = dictionary["place"].to_numpy()
        n[place], best[place] = dictionary["n"].to_numpy(), dictionary["best"].to_numpy()
        pairs, times = docs["pairs"].combine_chunks(), docs["times"].combine_chunks()
        pairs, ends, times = pairs.flatten().to_numpy(), np.cumsum([0, *pairs.value_lengths().to_pylist()]), times.flatten().to_numpy()
        sums = [np.concatenate([[0], np.cumsum(times * x[pairs], dtype=np.int64)]) for x in (best, n)]
        out = docs.select(kept)
        for name, total in zip(("n_best", "count_sum"), sums):
            out = out.append_column(name, pa.array(total[ends[1:]] - total[ends[:-1]]))
        return out

    schema = ", ".join(f"`{c}` {t}" for c, t in stored.select(kept).dtypes) + ", n_best long, count_sum long"
    return (stored.drop("dictionary").groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(add, schema))
