"""Search, shards and archives."""

import glob
import gzip
import hashlib
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from paytide.llm import queries, sharding, topk, warc
from paytide.session import ensure_checkpoint_dir


def test_top_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 100)
    monkeypatch.setattr(topk, "QUERY_ROWS", 16)
    monkeypatch.setattr(topk, "LEAF", 8)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(400, 5)), 1)
    vectors[50:80] = vectors[0]  # ties
    odd = [(1000, None, 0), (1005, [None] * 5, 0), (1010, [float("nan")] * 5, 0), (1015, [float("inf")] * 5, 0), (None, [1.0] * 5, 0), (1020, [], 0)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in topk.top_products(table, "id % 5 = 0", k=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    whole = np.floor(vectors * 64).astype(int)
    for q in range(0, 400, 5):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:7]
        assert sorted(got.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got
    assert topk.top_products(table.limit(0), "id % 5 = 0").count() == 0
    assert sorted(r.id for r in topk.top_products(table.where("vec_id < 3"), "id = 0").collect()) == [1, 2]


def test_shards(docs, rows, no_docs):
    got = sharding.assign_shards(docs.repartition(4), [1.0] * 6).collect()
    assert len(got) == len(rows) and {r.grown_shard for r in got if r.grown_shard != r.shard} <= {6}
    for shard in range(6):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    sizes = {i: len((t or "").encode()) + 8 for i, t, _ in rows}
    assert all(r.size == sizes[r.id] for r in got if r.id is not None)
    assert sharding.assign_shards(no_docs, [1.0]).count() == 0


def test_heavier_shards_take_more(spark):
    rows = spark.range(20000).select(sharding.shard_of(F.col("id"), [1.0, 3.0]).alias("s"))
    assert 0.72 < rows.where("s = 1").count() / 20000 < 0.78
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [1.0, 0.0])


def test_archives_round_trip(spark):
    long = "<p>" + "many words " * 200
    pages = [(1, "http://a/é b\r\nX: y", long), (2, None, long), (9, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "\x00\x00")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    path = f"{ensure_checkpoint_dir(spark)}/test-{uuid.uuid4().hex}"
    warc.archive(table.repartition(3), path)
    got = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
    assert set(got) == {p[0] for p in pages}
    for i, _, text in pages:
        payload, r = (text or "").encode(), got[i]
        revisit = i in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", "9") if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload is None if revisit else bytes(r.payload) == payload
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{path.removeprefix('file:')}/*/part-*"))
    assert text.count(b"WARC/1.1\r\n") == len(pages) and b"\r\nX: y" not in text
    warc.archive(table.limit(0), path + "-none")
    assert warc.read_archives(spark, path + "-none").count() == 0


def test_archives_are_bounded_by_bytes(spark):
    pages = spark.range(60, numPartitions=2).select(
        F.col("id").cast("string").alias("record_id"), F.lit("u").alias("uri"), F.lit(None).cast("string").alias("refers_to"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "").cast("binary").alias("payload"))
    path = f"{ensure_checkpoint_dir(spark)}/test-{uuid.uuid4().hex}"
    warc.write_archives(pages, path, 10_000)
    sizes = [len(open(f, "rb").read()) for f in glob.glob(f"{path.removeprefix('file:')}/*/part-*")]
    assert len(sizes) > 4 and max(sizes) <= 10_000
    assert sorted(int(r.record_id) for r in warc.read_archives(spark, path).collect()) == list(range(60))


def test_damaged_archives_are_refused():
    record = warc.record("1", "u", b"some payload", None)
    assert warc.parse(next(warc.members(iter([record[:9], record[9:], b"\0"]))))["payload"] == b"some payload"
    member = gzip.decompress(record)
    for damaged in (member.replace(b"some", b"same"), member[:-9], member.replace(b"WARC/", b"W/", 1)):
        with pytest.raises(ValueError):
            warc.parse(damaged)
    with pytest.raises(ValueError):
        list(warc.members(iter([record[:-20]])))


def test_ordinary_archives(spark):
    """Made-up records with what the standard leaves open: no digests, no HTTP length, no HTTP at all, other digests."""
    def member(kind, name, block, **fields):
        head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
        return gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")

    http = {"Content_Type": "application/http; msgtype=response"}
    records = [member("warcinfo", "a", b"software: x\r\n", Content_Type="application/warc-fields"), member("response", "b", b"HTTP/1.1 200 OK\r\n\r\nabc", **http),
               member("resource", "c", b"plain\r\n\r\ntext", WARC_Block_Digest="md5:00"), member("revisit", "d", b"HTTP/1.1 200 OK\r\n\r\n", **http), member("metadata", "e", b"")]
    got = [warc.parse(m) for m in warc.members(iter([b"".join(records)]))]
    assert [(r["record_type"], r["payload"], r["payload_bytes"]) for r in got] == [
        ("warcinfo", b"software: x\r\n", 13), ("response", b"abc", 3), ("resource", b"plain\r\n\r\ntext", 13), ("revisit", None, None), ("metadata", b"", 0)]
    assert got[1]["payload_digest"] == hashlib.sha1(b"abc").hexdigest() and got[3]["payload_digest"] is None


def test_pages_without_an_id_are_archived(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "x" * 2000), (None, "u", "x" * 2000), (None, None, None), (1, "u", "x" * 2000)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in queries.archived_pages(spark, str(tmp_path)).collect())
    assert got[2:] == [(1, 2000, "response", None)] * 2 and [r[:2] for r in got[:2]] == [(0, 0), (0, 2000)]
