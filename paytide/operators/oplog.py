"""The ordered operation log: the five operation tables merged in processing order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytide.constants import KIND_RANK
from paytide.sources.tables import Tables

LOG_COLUMNS = ["op_date", "op_kind", "kind_rank", "source_file", "seq", "doc", "payload"]
SEGMENT = ["op_date", "kind_rank", "source_file", "part"]
SEGMENT_ROWS = 100_000


def deduction_kind(action):
    """op_kind of a deduction row: 'attach', 'detach', or null for any other action."""
    return F.when(action == "attach", F.lit("attach")).when(action == "detach", F.lit("detach"))


def kind_rank(kind):
    expr = F.when(F.lit(False), F.lit(0))
    for name, rank in KIND_RANK.items():
        expr = expr.when(kind == name, F.lit(rank))
    # a deduction row with an unknown action keeps its place among deduction rows
    return expr.otherwise(F.lit(KIND_RANK["detach"]))


def _payload(df: DataFrame, skip: tuple[str, ...]) -> F.Column:
    rest = [c for c in df.columns if c not in skip]
    return F.to_json(F.struct(*[F.col(c) for c in rest]))


def union_operations(t: Tables) -> DataFrame:
    """All operation rows as (op_date, op_kind, kind_rank, source_file, seq, doc, payload)."""
    skip = ("source_file", "op_date", "seq", "doc")
    parts = [
        t.hire_ops.select("op_date", F.lit("hire").alias("op_kind"), "source_file", "seq", "doc",
                          _payload(t.hire_ops, skip).alias("payload")),
        t.removal_ops.select("op_date", F.lit("removal").alias("op_kind"), "source_file", "seq", "doc",
                             F.lit("{}").alias("payload")),
        t.deduction_ops.select("op_date", deduction_kind(F.col("action")).alias("op_kind"), "source_file",
                               "seq", "doc", _payload(t.deduction_ops, skip).alias("payload")),
        t.clock_marks.select("op_date", F.lit("clock").alias("op_kind"), "source_file", "seq", "doc",
                             _payload(t.clock_marks, skip).alias("payload")),
        t.shift_ops.select("op_date", F.lit("shift").alias("op_kind"), "source_file", "seq", "doc",
                           _payload(t.shift_ops, skip).alias("payload")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("kind_rank", kind_rank(F.col("op_kind"))).select(*LOG_COLUMNS)


def operation_log(t: Tables) -> DataFrame:
    """Number every operation row 1..n in processing order without a global sort.

    Order: op_date, kind rank, source_file, seq (identical copies in either
    order). Numbers are assigned from segment sizes: per-date totals (a table
    bounded by the calendar) give each date's offset, totals per kind, file and
    range of `seq` within a date give each segment's offset, and a row_number
    inside the segment completes the number. A segment stays at about
    SEGMENT_ROWS rows however large its file is.
    """
    rows = union_operations(t).withColumn("part", F.coalesce(F.floor(F.col("seq") / SEGMENT_ROWS), F.lit(-1)))
    seg = rows.groupBy(*SEGMENT).agg(F.count("*").alias("n"))
    day = seg.groupBy("op_date").agg(F.sum("n").alias("day_n"))
    day = day.withColumn(
        "day_offset",
        F.coalesce(F.sum("day_n").over(Window.orderBy("op_date").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    seg = seg.withColumn(
        "seg_offset",
        F.coalesce(F.sum("n").over(Window.partitionBy("op_date").orderBy("kind_rank", "source_file", "part")
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = seg.join(F.broadcast(day.select("op_date", "day_offset")), "op_date") \
        .select(*SEGMENT, (F.col("day_offset") + F.col("seg_offset")).alias("base"))
    in_seg = Window.partitionBy(*SEGMENT).orderBy("seq", "payload")
    return (rows.join(offsets, SEGMENT)
            .withColumn("order_no", (F.col("base") + F.row_number().over(in_seg)).cast("bigint"))
            .select("order_no", "op_date", "op_kind", "source_file", "seq", "doc", "payload"))


def write_operation_log(log: DataFrame, path: str) -> None:
    """Persist the log partitioned by op_date (dynamic overwrite of the dates present)."""
    (log.hint("rebalance", "op_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("op_date").parquet(path))
