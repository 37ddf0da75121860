"""SentencePiece encoding and decoding for merge-type vocabularies.

Adjacent symbols are merged in the order of their scores, leftmost first, from
an agenda of pairs. No piece of such a vocabulary mixes letters with other
characters or has a space behind its start, so texts fall into segments that
are encoded on their own, and each worker remembers the segments it has met.
All segments that a batch adds are checked against the sentencepiece library,
which also decodes the ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import batched, chain, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from paytide.llm.staging import sliced
from paytide.sources.batches import map_batches

SPACE = "▁"
REMEMBERED = 700_000  # segments; a full memory becomes the older one, which is dropped at the next change
CHECKED_AT_ONCE = 2000
FEW = 40  # characters
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class Segments(dict):
    """Ids by segment; looks for missing ones in an older memory and encodes the rest, which `new` lists."""

    def __init__(self, merge: Callable[[str], tuple[int, ...]], older: dict[str, tuple[int, ...]]):
        super().__init__()
        self.merge, self.older, self.new = merge, older, {}

    def __missing__(self, segment: str) -> tuple[int, ...]:
        ids = self.older.get(segment)
        if ids is None:
            ids = self.new[segment] = self.merge(segment)
        self[segment] = ids
        return ids


class PieceModel:
    """A merge-type vocabulary with byte fallback that leaves texts as they are but for spaces."""

    def __init__(self, proto: bytes):
        spec = model_pb2.ModelProto.FromString(proto)
        norm, trained = spec.normalizer_spec, spec.trainer_spec
        if (trained.model_type != trained.BPE or not trained.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or trained.treat_whitespace_as_suffix
                or {p.type for p in spec.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only merge-type models with byte fallback and without normalization are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.score = {p.piece: (-p.score, i) for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        first = next(i for i, p in enumerate(spec.pieces) if p.type == BYTE)
        self.byte_ids = range(first, first + 256)
        self.end_id = trained.eos_id
        self.segment = self._segments()
        self.known = Segments(self.merge, {})

    def _segments(self) -> re.Pattern:
        """Splits a text where no piece can reach across."""
        apart = "".join(sorted({c for p in self.score for a, b in re.findall(r"([^\W\d_])(?=([^▁]))", p)
                                if not re.match(r"[^\W\d_]", b) for c in a}
                               | {c for p in self.score for c in re.findall(r"(?:[\d_]|[^\w▁])([^\W\d_])", p)}))
        letter = rf"(?:(?![{re.escape(apart)}])[^\W\d_])" if apart else r"[^\W\d_]"
        found = re.compile(rf" *{letter}+| *(?:(?!{letter})[^ ])+| +")
        if any(len(found.findall(p.replace(SPACE, " "))) != 1 for p in self.score):
            found = re.compile(r" *[^ ]+| +")
        if "\n" in "".join(self.score) or any(len(found.findall(p.replace(SPACE, " "))) != 1 for p in self.score):
            raise ValueError("pieces of this vocabulary reach across spaces or lines")
        return found

    def merge(self, segment: str) -> tuple[int, ...]:
        """Ids of one segment, from an agenda of adjacent pairs ordered by score and place."""
        symbols, ids = (self.merge_few if len(segment) <= FEW else self.merge_many)(list(segment.replace(" ", SPACE))), []
        for s in symbols:
            ids += [self.score[s][1]] if s in self.score else [self.byte_ids[b] for b in s.encode()]
        return tuple(ids)

    def merge_few(self, symbols: list[str]) -> list[str]:
        """With a plain list as the agenda: the score of each pair, in the order of their places."""
        score, none = self.score.get, (inf, 0)
        agenda = [score(a + b, none)[0] for a, b in pairwise(symbols)]
        while agenda and (best := min(agenda)) < inf:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(symbols[i] + symbols[i + 1], none)[0]
            if i:
                agenda[i - 1] = score(symbols[i - 1] + symbols[i], none)[0]
        return symbols

    def merge_many(self, symbols: list[str]) -> list[str]:
        """With a heap as the agenda, for segments of any length."""
        score, end = self.score, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pairs = [a + b for a, b in pairwise(symbols)]
        agenda = [(score[p][0], i, i + 1, p) for i, p in enumerate(pairs) if p in score]
        heapify(agenda)
        while agenda:
            _, i, j, piece = heappop(agenda)
            if after[i] != j or not symbols[j] or symbols[i] + symbols[j] != piece:
                continue  # one of the two has been merged meanwhile
            k, h = after[j], before[i]
            symbols[i], symbols[j], after[i], after[j] = piece, "", k, -1
            if k < end:
                before[k] = i
                if (wider := piece + symbols[k]) in score:
                    heappush(agenda, (score[wider][0], i, k, wider))
            if h >= 0 and (wider := symbols[h] + piece) in score:
                heappush(agenda, (score[wider][0], h, i, wider))
        return list(filter(None, symbols))

    def check(self, made: dict[str, tuple[int, ...]]) -> None:
        """Compare new segments with the library's ids.

        Lines keep the segments apart there, as no piece holds a line break.
        """
        first, line = self.merge(" "), (self.byte_ids[10],)
        for some in batched(made.items(), CHECKED_AT_ONCE):
            expected = [*first, *chain.from_iterable(line + ids for _, ids in some)]
            if self.library.encode("".join("\n" + s for s, _ in some)) != expected:
                raise ValueError("the ids differ from those of the sentencepiece library")

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, without an end id."""
        if len(self.known) > REMEMBERED:
            self.known = Segments(self.merge, dict(self.known))
        ids = [list(chain.from_iterable(map(self.known.__getitem__, self.segment.findall(" " + t.replace(SPACE, " "))))) if t else []
               for t in texts]
        self.check(self.known.new)
        self.known.new = {}
        return ids

    def decode(self, ids: list[int]) -> str:
        """The library's text of `ids`, without the space that encoding puts first."""
        return self.library.decode(ids)


_models: dict[int, PieceModel] = {}


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded) of every row: the text's ids with an end id, and the text they decode to.

    Null counts as empty and has the end id alone.
    """
    with open(model_path, "rb") as f:
        proto = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(proto.value)
        if key not in _models:
            _models.clear()
            _models[key] = PieceModel(proto.value)
        model = _models[key]
        for b in sliced(batches, "text"):
            ids = model.encode([t or "" for t in b.column("text").to_pylist()])
            for x in ids:
                x.append(model.end_id)
            ends = np.cumsum([0, *map(len, ids)])
            joined = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
            yield pa.record_batch({"id": b.column("id"), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), joined),
                                   "decoded": pa.array(map(model.decode, ids), pa.string())})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "id long, ids array<int>, decoded string")
