"""Web archives: WARC records of one gzip member each, written and read through Spark.

Archives are written by Spark's text writer, so that they can go to any store
Spark reaches. It ends every row with a separator; a zero byte serves as one,
and takes the place of the zero that ends the gzip trailer of any record below
16 MB. Behind a longer record it is padding, which gzip readers skip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.llm.staging import Stages, sliced
from paytide.sources.batches import map_batches

READ_BLOCK = 1 << 16
FILE_BYTES = 64 << 20  # a reader holds a whole file
FIXED_DATE = "1970-01-01T00:00:00Z"  # the same pages give the same archive
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:record:{quote(record_id)}>",
              "WARC-Date": FIXED_DATE, "WARC-Target-URI": None if uri is None else quote(uri, safe="%:/?#[]@!$&'()*+,;=~"),
              "WARC-Refers-To": refers_to and f"<urn:record:{quote(refers_to)}>", "WARC-Profile": refers_to and SAME_PAYLOAD,
              "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
              "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write rows (record_id, uri, payload, refers_to) as archives into the new folder `path`.

    An archive holds at most `file_bytes`, or one longer record. Each task numbers
    its archives, and those of one number share a folder.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        volume = held = 0
        for b in sliced(batches, "payload"):
            made = [record(*row) for row in zip(*(b.column(c).to_pylist() for c in ("record_id", "uri", "payload", "refers_to")))]
            volumes = []
            for m in made:
                if held and held + len(m) > file_bytes:
                    volume, held = volume + 1, 0
                held += len(m)
                volumes.append(volume)
            yield pa.record_batch({"value": [m[:-1] if m[-1] == 0 else m for m in made], "volume": pa.array(volumes, pa.int32())})

    rows = pages.select("record_id", "uri", "payload", "refers_to")
    (map_batches(rows, run, "value binary, volume int").select(F.col("value").cast("string"), "volume")
     .write.partitionBy("volume").option("lineSep", "\0").text(path))


def members(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of each gzip member, inflated as its blocks arrive."""
    held, inflater = [], None
    for block in blocks:
        while block:
            if inflater is None:
                block = block.lstrip(b"\0")
                if not block:
                    break
                held, inflater = [], zlib.decompressobj(wbits=31)
            held.append(inflater.decompress(block))
            block = b""
            if inflater.eof:
                yield b"".join(held)
                block, inflater = inflater.unused_data, None
    if inflater is not None:
        raise ValueError("the archive ends inside a record")


def headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def hex_digest(labelled: str) -> str:
    """A labelled SHA-1 digest, in hex or in base 32, as bare lower-case hex."""
    value = labelled.partition(":")[2]
    return base64.b32decode(value).hex() if len(value) == 32 else value.lower()


def parse(member: bytes) -> dict:
    """One record, framed by its Content-Length and checked against the SHA-1 digests it has.

    The payload is the body of an HTTP message, or else the whole block. That of a
    revisit lies elsewhere, so its size is what its HTTP header says, if anything.
    """
    head, _, rest = member.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        raise ValueError("a record must begin with its WARC version")
    field = headers(head)
    size = int(field["content-length"])
    block, end = rest[:size], rest[size:]
    if len(block) < size or end != b"\r\n\r\n":
        raise ValueError(f"{field['warc-record-id']}: the block does not have its Content-Length")
    revisit, http, payload = field["warc-type"] == "revisit", b"", block
    if field.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    digests = {k: field[f"warc-{k}-digest"] for k in ("block", "payload") if field.get(f"warc-{k}-digest", "").lower().startswith("sha1:")}
    for name, content in (("block", block), ("payload", None if revisit else payload)):
        if name in digests and content is not None and hashlib.sha1(content).hexdigest() != hex_digest(digests[name]):
            raise ValueError(f"{field['warc-record-id']}: the content does not match its digest")
    stated = headers(http).get("content-length") if revisit else len(payload)
    digest = hex_digest(digests["payload"]) if "payload" in digests else None if revisit else hashlib.sha1(payload).hexdigest()
    name = lambda k: unquote(field[k].removeprefix("<urn:record:").removesuffix(">")) if k in field else None
    return {"record_id": name("warc-record-id"), "uri": field.get("warc-target-uri"), "record_type": field["warc-type"],
            "refers_to": name("warc-refers-to"), "payload": None if revisit else payload,
            "payload_bytes": stated and int(stated), "payload_digest": digest}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record under `path`, in the columns that `parse` returns.

    `payload` is null for revisits; `payload_bytes` and `payload_digest` are
    those of the full payload. Damaged records raise an error. A task holds one
    archive at a time, which can have up to 2 GB.
    """
    schema = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in sliced(batches, "content", 1):
            content, rows, held = memoryview(b.column("content")[0].as_buffer()), [], 0
            for member in members(bytes(content[i:i + READ_BLOCK]) for i in range(0, len(content), READ_BLOCK)):
                rows.append(parse(member))
                held += len(member)
                if held > READ_BLOCK * 64:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(spark.read.format("binaryFile").load(path).select("content"), run,
                       "record_id string, uri string, record_type string, refers_to string, payload binary, "
                       "payload_bytes long, payload_digest string")


def archive(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, id_col: str = "page_id",
            uri_col: str = "url", payload_col: str = "html") -> None:
    """Write every row of `pages` as a record into the new folder `path`.

    Of equal payloads of at least `min_revisit_bytes`, the one with the largest
    id becomes the response and the others revisit it. A null payload is empty,
    a null id is written as an empty record id and never revisited.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = Stages(pages.sparkSession).keep(
        rows.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("id").isNotNull())
        .groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    write_archives(rows.join(first, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"), "uri", "payload",
        F.when(F.col("first") != F.col("id"), F.col("first").cast("string")).alias("refers_to")), path)
