"""Filters over documents (doc_id, text, ...) that return the rows to keep, with all their columns.

Rows are told apart by `doc_id`; a row without one is kept, as no decision can be tied to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm import exact, language, simhash, toxicity
from paytide.llm.staging import Stages


def without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """`docs` without the ids in `rejected` (doc_id)."""
    return docs.join(Stages(docs.sparkSession).keep(rejected.where("doc_id is not null").distinct(), name), "doc_id", "left_anti")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drops the documents that the toxicity chain finds toxic."""
    return without(docs, toxicity.judge(docs, labels).where("toxic").select("doc_id"), "toxic")


def with_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Drops documents without letters, those unlike all labelled languages, and those where none is more probable than `least`."""
    found = language.predict(docs, language.learn(docs))
    unknown = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < least) | F.col("foreign")
    return without(docs, found.where(unknown).select(F.col("id").alias("doc_id")), "unidentified")


def without_copies(docs: DataFrame) -> DataFrame:
    """Keeps one document of each text, white space aside."""
    return without(docs, exact.exact_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id")), "copies")


def without_near_copies(docs: DataFrame, shingle: int, max_distance: int = simhash.MAX_DISTANCE) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    found = simhash.near_duplicates(docs, shingle, max_distance)
    return without(docs, found.where("component != id").select(F.col("id").alias("doc_id")), "near-copies")
