"""Exact and near duplicates against brute force, also where fingerprints collide."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from paytide.llm import exact, filters, golay, simhash
from paytide.llm.components import connected
from paytide.llm.staging import Stages


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 500)
    others = words ^ (1 << rng.integers(0, 23, 500)) ^ (1 << rng.integers(0, 23, 500))
    keys = [set(), set()]
    for side, w in enumerate((words, others)):
        keys[side] = set(zip(*(x.tolist() for x in golay.near_codewords(w))))
    assert {i for i, _ in keys[0] & keys[1]} == set(range(500))


def slow_fingerprint(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "One two", "A b C d\tE f g", "x y " * 50, "ÉA Éb c d"])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 3) == slow_fingerprint(text, 3)


def linked(prints, distance):
    """Smallest id reachable from each row, by comparing all pairs."""
    ids = sorted({i for i, _ in prints if i is not None})
    print_of = dict(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (print_of[a] ^ print_of[b]).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates(docs, rows):
    got = simhash.near_duplicates(docs, 3).collect()
    assert len(got) == len(rows)
    prints = [(r.id, r.fingerprint % 2**64) for r in got]
    assert {i: p for i, p in prints if i is not None} == {r[0]: simhash.fingerprint(r[1], 3) for r in rows if r[0] is not None}
    root = linked(prints, 2)
    assert all(r.component == root[r.id] for r in got if r.id is not None)
    assert len({r.component for r in got if r.id is not None and 200 <= r.id < 206}) == 1


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_crowded_fingerprints(spark, distance):
    """Hundreds of fingerprints around one centre, with chains away from it."""
    rng = np.random.default_rng(distance)
    centre = int(rng.integers(0, 2**63))
    prints = {centre} | {centre ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 40, (150, 3))}
    prints |= {int(x) for x in rng.integers(0, 2**63, 50)}
    table = list(enumerate(sorted(prints)))
    stages = Stages(spark)
    df = stages.keep(spark.createDataFrame([(p, i) for i, p in table], "fingerprint long, rep long"), "t")
    roots = {r.node: r.root for r in connected(simhash.links(df, stages, distance), stages).collect()}
    assert {i: roots.get(i, i) for i, _ in table} == linked(table, distance)


def test_long_chains_are_connected(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (101, 100), (None, 3)]
    got = connected(spark.createDataFrame(edges, "a long, b long"), Stages(spark)).collect()
    assert {r.node: r.root for r in got} == {i: 0 for i in range(1, 61)} | {101: 100}


@pytest.mark.parametrize("bases, prime", [(exact.BASES, exact.PRIME), ((3, 5, 7, 11), 2)])
def test_exact_duplicates(docs, rows, bases, prime):
    groups = {}
    for i, text, _ in rows:
        if i is not None:
            groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    got = exact.exact_duplicates(docs, bases=bases, prime=prime).collect()
    assert len(got) == len(rows)
    assert {r.id: tuple(r[1:]) for r in got if r.id is not None} == want
    assert all(r.kept for r in got if r.id is None)


def test_hashes_combine_at_any_place():
    text = bytes(range(256)) * 9
    value = lambda t, b: sum(x * pow(b, i, exact.PRIME) for i, x in enumerate(reversed(t))) % exact.PRIME
    assert exact.polynomial([text, b"", b"a"]).tolist() == [[value(t, b) for b in exact.BASES] for t in (text, b"", b"a")]
    left, right = exact.polynomial([text[:700], text[700:]])
    shift = np.array([pow(b, len(text) - 700, exact.PRIME) for b in exact.BASES])
    assert (exact.combine(left, right, shift) == exact.polynomial([text])[0]).all()


def test_repeated_and_missing_rows(spark, no_docs):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab"), (2, "c")], "doc_id long, text string")
    got = sorted(map(tuple, exact.exact_duplicates(twice).drop("text_sha256").collect()))
    assert got == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False), (2, 2, 1, True)]
    assert exact.exact_duplicates(no_docs).count() == simhash.near_duplicates(no_docs, 3).count() == 0


def test_filters_keep_one_of_each_group(docs):
    kept = filters.without_near_copies(filters.without_copies(docs), 3)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len([i for i in ids if i and 200 <= i < 206]) <= 1 and ids.count(None) == 2 and {0, 1, 2, 3} <= set(ids)
