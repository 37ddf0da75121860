"""Tokens of two tokenizers over the same texts, against a check of every pair of tokens."""

import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from paytide.llm import align


@pytest.fixture(scope="module")
def paths(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"


def ranges(parts):
    at = 0
    for i, part in parts:
        yield i, at, at + len(part)
        at += len(part)


def by_hand(texts, paths):
    """(links, groups) of each text, from the tokenizers' own offsets and pieces."""
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    for text in texts:
        got = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(got.ids, got.tokens)]
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not text or any(b"".join(x for _, x in side) != b" " + text.encode() for side in (a, b)):
            yield None
            continue
        a, b = [*ranges(a)], [*ranges(b)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
                  for start, end in zip([0, *ends], ends)]
        yield len(a), len(b), links, groups


def test_links_and_counts(spark, docs, rows, paths, monkeypatch):
    monkeypatch.setattr(align, "LANE", 3)
    odd = ["<|endoftext|> <s></s>", "a\x00b", "  \t\n two  ", "naïve café 日本語 \U0001f600", "x" * 300, "don't  stop", "a▁b"]
    texts = {i: t for i, t, _ in rows if i is not None and i not in (404, *range(201, 312))} | {900 + i: t for i, t in enumerate(odd)}
    table = spark.createDataFrame([(i, t, "k", 1, 2) for i, t in texts.items()], "doc_id long, text string, block string, pairs int, n_a int")
    aligned = align.align(table.repartition(5), *paths)
    got = {r.id: r for r in aligned.collect()}
    counted = {r.id: r for r in align.with_link_counts(aligned.drop("groups")).collect()}
    assert set(got) == set(counted) == set(texts)
    expected = dict(zip(texts, by_hand(texts.values(), paths)))
    assert expected[906] is None and expected[402] is not None
    held = Counter(pair for x in expected.values() if x for pair in set(x[2]))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for i, x in expected.items():
        r, c = got[i], counted[i]
        a, b, links, groups = x or (0, 0, [], [])
        assert (r.n_a, r.n_b, r.n_links, r.n_groups, r.groups) == (a, b, len(links), len(groups), ";".join(groups)), texts[i]
        assert (c.n_best, c.count_sum) == (sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links))


def test_no_texts(spark, no_docs, paths):
    assert align.with_link_counts(align.align(no_docs, *paths)).count() == 0
    nothing = spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string")
    found = align.with_link_counts(align.align(nothing, *paths)).collect()
    assert sorted((r.id or 0, r.n_a, r.n_links, r.n_best, r.count_sum, r.groups) for r in found) == [(0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, "")]
