"""Each operator over a folder of tables: `documents`, `pages`, `embeddings` and `labels`."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.llm import align, exact, language, packing, pagetext, periodic, pieces, sharding, simhash, topk, toxicity, warc
from paytide.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
SHARDS = 24
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: fingerprint and component of each document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer inner products for every twentieth vector."""
    found = topk.top_products(table(spark, folder, "embeddings"), "id % 20 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    found = language.predict(docs, language.learn(docs.where(~language.held_out())))
    return found.select(F.col("id").alias("doc_id"), language.held_out("id").alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    found = pagetext.extract_text(table(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of each document lie in sequences of 1024 tokens."""
    return packing_digests(table(spark, folder, "documents"), tokenizer(PACKING_TOKENIZER))


def packing_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The packed pieces of `docs`, with a checksum in place of their ids."""
    found = packing.pack(docs, tokenizer_path)
    return found.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of low quality, then that it is toxic, and the decision on the latter."""
    docs = table(spark, folder, "documents")
    return toxicity.judge(docs, table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document by its id, its place there, and its shard if there were one more."""
    found = sharding.assign_shards(table(spark, folder, "documents"), [1.0] * SHARDS)
    return found.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    found = pieces.encode_pieces(table(spark, folder, "documents"), tokenizer(PIECE_MODEL))
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text but for white space."""
    found = exact.exact_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages as WARC archives and list the records read back from them."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.archive(table(spark, folder, "pages"), path)
    found = warc.read_archives(spark, path)
    return found.select(F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in each document, and how common their links are in the corpus."""
    found = align.align(table(spark, folder, "documents"), tokenizer(PACKING_TOKENIZER), tokenizer(PIECE_MODEL))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return (align.with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"))
            .select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text: how many, the one with the most periods, and digests of all runs and of the text without repeats."""
    found = periodic.find_runs(docs).withColumn("best", periodic.strongest())
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
