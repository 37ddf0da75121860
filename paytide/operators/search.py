"""Many employee searches at once, by parts of texts instead of comparing every filter with every employee.

All parts of up to three characters of each document and name are indexed. A
filter of that length is answered by the index; a longer one is compared only
with the texts that hold its rarest part. Equal filters are answered once.

Parts and matches are many rows in small files, so their joins name the side that
is kept in memory: a share of the filters or requests in each task.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.functions.skew import salted_join
from paytide.sources.batches import map_batches

PART = 3  # characters


def fold(text: str) -> str:
    """The text in lower case without accents and other combining marks."""
    return "".join(c.lower() for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


def with_folded(df: DataFrame, column: str) -> DataFrame:
    """`df` with the column `folded`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.append_column("folded", pa.array([t if t is None else fold(t) for t in b.column(column).to_pylist()], pa.string()))

    return map_batches(df, run, ", ".join(f"{c} {t}" for c, t in df.dtypes) + ", folded string")


def parts(shortest: Column) -> Column:
    """The distinct parts of column `folded` that have `shortest` to three characters."""
    return F.array_distinct(F.flatten(F.transform(F.sequence(shortest, F.lit(PART)), lambda n: F.when(
        n <= F.length("folded"), F.transform(F.sequence(F.lit(1), F.length("folded") - n + 1), lambda i: F.substring(F.col("folded"), i, n)))
        .otherwise(F.array().cast("array<string>")))))


def search_results(requests: DataFrame, employees: DataFrame, materialize) -> DataFrame:
    """One row per request and active employee found: (request_id, doc, matched_on, exact, found).

    `requests` has request_id and filter_text. Digits search the document, other
    filters the name, where case and accents don't matter; `exact` tells whether they
    do agree. A request without a filter asks for the whole list and has one row
    ('all'), as has one that finds nobody ('none').
    """
    active = employees.where("is_active")
    texts = active.select(F.lit("doc").alias("matched_on"), "doc", F.col("doc").alias("text"))
    texts = texts.unionByName(active.select(F.lit("name").alias("matched_on"), "doc", F.col("full_name").alias("text")))
    texts = materialize(with_folded(texts.where("text is not null"), "text"), "search-texts")
    index = texts.select("matched_on", "doc", F.explode(F.array_append(parts(F.lit(1)), F.lit(""))).alias("part"))

    asked = requests.select("request_id", F.trim("filter_text").alias("filter"))
    typed = F.when(F.col("filter").rlike(r"\A[0-9]+\z"), "doc").otherwise("name")
    filters = with_folded(asked.where("filter != ''").select("filter", typed.alias("matched_on")).distinct(), "filter")
    # a short filter is one part itself; of a longer one, the part that the fewest texts hold is looked up
    length = F.least(F.length("folded"), F.lit(PART))
    held = filters.withColumn("part", F.explode(F.when(length > 0, parts(F.greatest(length, F.lit(1)))).otherwise(F.array(F.lit("")))))
    counts = index.groupBy("matched_on", "part").agg(F.count("*").alias("n"))
    keys = held.join(counts, ["matched_on", "part"], "left").groupBy("filter", "matched_on", "folded").agg(
        F.min_by("part", F.coalesce("n", F.lit(0))).alias("part"))
    matches = (index.join(keys.withColumnRenamed("folded", "wanted").hint("shuffle_hash"), ["matched_on", "part"]).join(texts, ["matched_on", "doc"])
               .where(F.contains("folded", "wanted"))
               .select("filter", "matched_on", "doc", F.contains("text", "filter").alias("exact")))
    matches = materialize(matches, "search-matches")

    found = matches.groupBy("filter").agg(F.count("*").alias("found"))
    asking = asked.where("filter != ''").join(found, "filter", "left")
    nobody = asking.where("found is null").select("request_id", F.lit(None).cast("string").alias("doc"), F.lit("none").alias("matched_on"),
                                                  F.lit(None).cast("boolean").alias("exact"), F.lit(0).cast("bigint").alias("found"))
    # a common filter is asked often and finds many, so its matches are split over several tasks
    answers = (salted_join(matches, asking.where("found is not null").hint("shuffle_hash"), "filter", "inner", spread=F.hash("doc"))
               .select("request_id", "doc", "matched_on", "exact", "found").unionByName(nobody))
    lists = asked.where("filter is null or filter = ''").select(
        "request_id", F.lit(None).cast("string").alias("doc"), F.lit("all").alias("matched_on"), F.lit(None).cast("boolean").alias("exact"),
        active.select(F.count("*")).scalar().alias("found"))
    return answers.unionByName(lists)
