"""Weighted rendezvous hashing of records into shards, with a place in each shard.

Every shard draws a score from the record's key and its own number, and the
highest score takes the record. A new shard changes no other score, so it only
takes records into itself; a heavier shard wins in proportion to its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.llm.staging import Stages


def shard_of(key: Column, weights: list[float]) -> Column:
    """Number of the shard that takes `key`; equal keys, null included, share a shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        scores.append(F.struct((F.lit(-float(weight)) / F.log(share)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def with_slots(rows: DataFrame, stages: Stages, shard_col: str = "shard") -> DataFrame:
    """`rows` with `slot`, numbered without gaps from 0 in each shard.

    Rows are numbered within each shard and input partition, after all rows that
    earlier partitions put there, so no task holds a whole shard or a whole key.
    """
    placed = stages.keep(rows.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()),
                         "placed")
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (placed.groupBy(shard_col, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy("_at"))
    return (placed.withColumn("_inside", inside).join(firsts, [shard_col, "_part"])
            .withColumn("slot", F.col("_first") + F.col("_inside") - 1).drop("_part", "_at", "_first", "_inside"))


def assign_shards(docs: DataFrame, weights: list[float], key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot, grown_shard) of every row of `docs`.

    `size` is the UTF-8 length of the text plus 8 bytes for the key (null text:
    none), `grown_shard` the shard once another one of mean weight has joined.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(key_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(F.col(key_col), weights).alias("shard"),
        shard_of(F.col(key_col), [*weights, sum(weights) / len(weights)]).alias("grown_shard"))
    return (with_slots(rows, Stages(docs.sparkSession))
            .select("id", "size", "text_crc32", "shard", "slot", "grown_shard"))
