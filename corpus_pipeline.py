"""Documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns those it
keeps; the last one returns the packed pieces. `run` writes every stage's
result as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytide.llm import filters
from paytide.llm.queries import PACKING_TOKENIZER, SHINGLE_WORDS, packing_digests, table, tokenizer
from paytide.llm.staging import Stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return filters.without_toxic(docs, table(spark, sf_dir, "labels"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return filters.with_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return filters.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return filters.without_near_copies(docs, SHINGLE_WORDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing_digests(docs, tokenizer(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` in `sf_dir`."""
    docs, stages = table(spark, sf_dir, "documents"), Stages(spark)
    for name, stage in STAGES:
        docs = stages.keep(stage(spark, docs, sf_dir), name)
    return docs
