"""XML documents as they were received, in a text column: receipts for senders and new catalogue types.

Each document is parsed on its own, so a broken one spoils no other. Parsing
only takes the attribute texts apart; Spark reads and judges their values.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.functions.timecalc import minute_diff
from paytide.sources.batches import map_batches
from paytide.sources.stored import read_stored

MARK = "struct<no: int, doc: string, entry: string, exit: string>"
DAYS = f"document_id long, parsed boolean, days array<struct<op_date: string, elements: long, marks: array<{MARK}>>>"
TYPES = ("document_id long, received_at timestamp, valid boolean, "
         "types array<struct<kind: string, type_id: int, name: string, movement: string>>")
READABLE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
SECTIONS = {"event": "TiposEvento/TipoEvento", "movement": "TiposMovimiento/TipoMovimiento", "deduction": "TiposDeduccion/TipoDeduccion"}
STORED_TYPES = "kind string, type_id int, name string, movement_type_id int, document_id long"


def root_of(content: str | None) -> ElementTree.Element | None:
    """The root element, or None if the document is missing or not well-formed."""
    try:
        return ElementTree.fromstring(re.sub(r"\A<\?xml\s.*?\?>", "", (content or "").strip(), flags=re.S))
    except ElementTree.ParseError:
        return None


def day_nodes(root: ElementTree.Element | None) -> list[dict]:
    """Date text, number of elements and clock marks of each day node."""
    nodes = root.findall("FechaOperacion") if root is not None and root.tag == "Operaciones" else []
    return [{"op_date": n.get("Fecha"), "elements": len(n),
             "marks": [{"no": i, "doc": m.get("ValorDocumentoIdentidad"), "entry": m.get("HoraEntrada"), "exit": m.get("HoraSalida")}
                       for i, m in enumerate(n.findall("MarcaAsistencia"))]} for n in nodes]


def catalogue_types(root: ElementTree.Element | None) -> list[dict] | None:
    """Every type of a catalogue document, or None if any of them can't be stored."""
    if root is None:
        return None
    found = [(kind, e) for kind, path in SECTIONS.items() if root.tag == "Datos" for e in root.findall(path)]
    if any(not re.fullmatch("[0-9]{1,9}", e.get("Id", "")) or not e.get("Nombre") or kind == "movement" and e.get("Accion") not in ("C", "D")
           for kind, e in found):
        return None
    types = [{"kind": kind, "type_id": int(e.get("Id")), "name": e.get("Nombre"), "movement": e.get("TipoMovimiento")} for kind, e in found]
    repeated = max(Counter((t["kind"], t["type_id"]) for t in types).values(), default=0) > 1
    return None if repeated else types


def readable(text: str) -> Column:
    """The time in column `text`, null if it is none; a final Z has no meaning."""
    return F.when(F.col(text).rlike(READABLE), F.regexp_replace(text, "Z$", "").try_cast("timestamp"))


def document_receipts(documents: DataFrame, out: str) -> DataFrame:
    """One receipt per day node, and per document without any.

    Writes under `out` the readable marks, the unreadable ones with their
    attribute texts, and the ids of malformed documents.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            roots = [root_of(c) for c in b.column("content").to_pylist()]
            yield pa.record_batch([b.column("document_id"), pa.array([r is not None for r in roots]),
                                   pa.array([day_nodes(r) for r in roots], days)], ["document_id", "parsed", "days"])

    mark = pa.struct([("no", pa.int32()), ("doc", pa.string()), ("entry", pa.string()), ("exit", pa.string())])
    days = pa.list_(pa.struct([("op_date", pa.string()), ("elements", pa.int64()), ("marks", pa.list_(mark))]))
    spark = documents.sparkSession
    rows = documents.where("kind = 'operations'").select("document_id", "content")
    map_batches(rows, parse, DAYS).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.schema(DAYS).parquet(f"{out}/parsed")

    nodes = parsed.select("document_id", "parsed", F.posexplode_outer("days").alias("day_no", "d"))
    marks = (nodes.select("document_id", "day_no", F.inline("d.marks"))
             .withColumns({"entry_time": readable("entry"), "exit_time": readable("exit")})
             .withColumn("unreadable", F.col("entry_time").isNull() | F.col("exit").isNotNull() & F.col("exit_time").isNull()))
    marks.where("not unreadable").select("document_id", "day_no", "no", "doc", "entry_time", "exit_time").write.mode("overwrite").parquet(f"{out}/marks")
    marks.where("unreadable").select("document_id", "day_no", "no", "doc", "entry", "exit").write.mode("overwrite").parquet(f"{out}/unreadable_marks")
    parsed.where("not parsed").select("document_id").write.mode("overwrite").parquet(f"{out}/malformed_documents")

    sums = marks.groupBy("document_id", "day_no").agg(
        F.count_if("unreadable").alias("unreadable"),
        F.sum(F.when(~F.col("unreadable"), minute_diff(F.col("entry_time"), F.col("exit_time")))).alias("minutes"))
    a_day = F.col("day_no").isNotNull()
    status = F.when(a_day, "read").when(F.col("parsed"), "empty").otherwise("malformed")
    date = F.when(F.col("d.op_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("d.op_date").try_cast("date"))
    return nodes.join(sums, ["document_id", "day_no"], "left").select(
        "document_id", "day_no", status.alias("status"), date.alias("op_date"), "d.elements",
        F.when(a_day, F.size("d.marks")).cast("bigint").alias("marks"),
        F.when(a_day, F.coalesce("unreadable", F.lit(0))).cast("bigint").alias("unreadable"),
        F.when(a_day, F.coalesce("minutes", F.lit(0))).cast("bigint").alias("minutes"))


def type_catalog_load(documents: DataFrame, store: str) -> DataFrame:
    """Add the types of new catalogue documents to `store`, all or nothing per document, and return what is stored.

    Documents count in the order of their receipt, and the first to bring an id
    defines it. A deduction is linked to the movement of its movement name among
    those stored by then. Rejected documents are logged under `store` as well.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            types = [catalogue_types(root_of(c)) for c in b.column("content").to_pylist()]
            yield pa.record_batch([b.column("document_id"), b.column("received_at"), pa.array([t is not None for t in types]),
                                   pa.array([t or [] for t in types], entries)], ["document_id", "received_at", "valid", "types"])

    entries = pa.list_(pa.struct([("kind", pa.string()), ("type_id", pa.int32()), ("name", pa.string()), ("movement", pa.string())]))
    spark = documents.sparkSession
    parsed = map_batches(documents.where("kind = 'catalog'").select("document_id", "received_at", "content"), parse, TYPES)
    rejected = read_stored(spark, f"{store}/rejected", "document_id long")
    parsed.where("not valid").select("document_id").join(rejected, "document_id", "left_anti").write.mode("append").parquet(f"{store}/rejected")

    stored = read_stored(spark, f"{store}/types", STORED_TYPES)
    order = F.struct("received_at", "document_id").alias("at")
    added = (parsed.select(order, F.inline("types")).groupBy("kind", "type_id")
             .agg(F.min_by(F.struct("at", "name", "movement"), "at").alias("t")).select("kind", "type_id", "t.*")
             .join(stored, ["kind", "type_id"], "left_anti"))
    earlier = F.lit(None).cast("struct<received_at: timestamp, document_id: bigint>").alias("since")
    movements = (added.where("kind = 'movement'").select(F.col("name").alias("movement"), F.col("type_id").alias("linked"), F.col("at").alias("since"))
                 .unionByName(stored.where("kind = 'movement'").select(F.col("name").alias("movement"), F.col("type_id").alias("linked"), earlier)))
    links = (added.where("kind = 'deduction'").join(movements, "movement").where("since is null or since <= at")
             .groupBy("kind", "type_id").agg(F.min("linked").alias("movement_type_id")))
    (added.join(links, ["kind", "type_id"], "left").select("kind", "type_id", "name", "movement_type_id", F.col("at.document_id").alias("document_id"))
     .write.mode("append").partitionBy("kind").parquet(f"{store}/types"))
    return spark.read.schema(STORED_TYPES).parquet(f"{store}/types").select("kind", "type_id", "name", "movement_type_id", "document_id")
