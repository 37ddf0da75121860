"""Each operator over a folder of tables, and the pipeline against its stages one by one."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paytide.llm import queries
from tests.conftest import data_dir

COLUMNS = {
    "simhash_components": "doc_id fingerprint component_id", "nearest_vectors": "query_id rank vec_id score",
    "document_languages": "doc_id held_out lang_pred score", "page_texts": "page_id url text n_chars",
    "packed_pieces": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "document_shards": "doc_id size text_crc32 law shard slot grown_shard", "document_pieces": "doc_id n_tokens ids_sha256 decoded_sha256",
    "exact_copies": "doc_id keep_id group_size kept text_sha256", "archived_pages": "page_id payload_bytes payload_digest record_type refers_to",
    "token_alignment": "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    "personal_data": "doc_id n_email n_ip n_card n_phone base_sha256 spans",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The first documents, pages and vectors of a folder, as one that the queries read."""
    folder = tmp_path_factory.mktemp("tables")
    for name, key in (("documents", "doc_id"), ("pages", "page_id"), ("embeddings", "vec_id"), ("labels", "doc_id")):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").orderBy(key).limit(60).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_equals_its_stages(spark):
    """Documents that any stage drops by itself are gone, all others are packed whole."""
    folder = data_dir("sf0.001")
    docs = queries.table(spark, folder, "documents")
    packed = corpus_pipeline.run(spark, folder).groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("whole")).collect()
    assert packed and all(r.n == r.whole for r in packed)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}
    assert np.sum([r.n for r in packed]) == queries.packing_digests(docs, queries.tokenizer(queries.PACKING_TOKENIZER)).agg(F.sum("length")).first()[0]
