"""The stages from documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_keeps_documents_as_they_were(spark, odd_texts):
    docs = (odd_texts.withColumn("lang", F.lit("en")).withColumn("source", F.lit("s"))
            .withColumn("n_chars", F.length("text").cast("long")))
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.schema.names == docs.schema.names, name
        assert out.where("n_chars <> length(text)").count() == 0
        assert stage(spark, docs.limit(0), root).count() == 0


def test_sequences_hold_their_tokens(spark, corpus):
    out = corpus_pipeline.pack_sequences(spark, corpus, "")
    assert out.where("length > 0").count() > 0
    assert out.where("octet_length(ids) <> 4 * length or crc32(ids) <> ids_crc32").count() == 0


def test_whole_run(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    out = corpus_pipeline.run(spark, root)
    assert 0 < out.select("doc_id").distinct().count() < spark.read.parquet(f"{root}/documents.parquet").count()
