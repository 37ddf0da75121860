"""Periodic runs against a check of every period at every word."""

import random
import re

import numpy as np
import pytest

from paytide.llm import periodic


def by_hand(words):
    """Runs as (start, length, period), trying all periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            n = 0
            while i + q + n < len(words) and words[i + n] == words[i + q + n]:
                n += 1
            if n and n + q >= max(6, 4 * q):
                found.setdefault((i, n + q), q)
            i += n + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(rng, size, letters):
    out = []
    while len(out) < size:
        part = rng.choices(letters, k=rng.choice((1, 2, 3, 5, 8, 9, 12, 16, 17, 23, 31, 32, 33, 40)))
        out += (part * rng.randint(1, 9))[rng.randrange(len(part)):]
        if len(out) > 20 and rng.random() < 0.4:  # runs within runs
            i = rng.randrange(len(out) - 10)
            out += out[i:i + rng.randint(5, 60)] * rng.randint(1, 6)
    return out[:size]


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefghij"])
def test_runs_of_all_periods(letters):
    rng = random.Random(letters)
    for size in (1, 5, 6, 7, 40, 300, 900, 900, 900):
        words = repetitive(rng, size, letters)
        assert periodic.runs(np.array([*map(ord, words)])).tolist() == [[*r] for r in by_hand(words)], "".join(words)


def test_texts(spark, docs, rows):
    rng = random.Random(6)
    texts = {i: t for i, t, _ in rows if i is not None and i != 404}
    texts |= {1000 + i: " \n".join(repetitive(rng, rng.randint(0, 200), ["kor", "tuk", "é", "　", "\x1c"])) for i in range(60)}
    texts |= {2000: " a\x0b a\x0ca a a\ta\r", 2001: "a\x1fb " * 7, 2002: "a\xa0b " * 7}
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, runs string")
    got = periodic.find_runs(table.repartition(3)).withColumn("strongest", periodic.strongest()).collect()
    assert len(got) == len(texts)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.id] or "")
        runs = by_hand(words)
        assert [tuple(x) for x in r.runs] == runs and r.collapsed == collapsed(words, runs), repr(texts[r.id])
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        assert (r.strongest and tuple(r.strongest)) == best
    assert periodic.find_runs(docs.where("doc_id = 404")).first().runs == [(0, 60000, 1)]


def test_one_long_period_and_no_rows(spark, no_docs):
    block = " ".join(f"w{i}" for i in range(30000))
    one = spark.createDataFrame([(1, f"start {block} {block} {block} {block} w0 w1 end"), (1, None)], "doc_id long, text string")
    assert sorted(map(str, (r.runs for r in periodic.find_runs(one).collect()))) == ["[Row(start=1, length=120002, period=30000)]", "[]"]
    assert periodic.find_runs(no_docs).count() == 0
