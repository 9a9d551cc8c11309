"""The operators applied to whole corpus tables: ``documents``, ``pages``, ``embeddings`` and ``labels``.

Every job is a function of (spark, folder) returning a DataFrame. Tokenizer
files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentscope.llm import bpe, html_text, line_dedup, packing, phrases, quality_rules, simhash, site_quality, url_filter
from contentscope.llm import vector_dedup
from contentscope.sources.warehouse import read_table

SEQUENCE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

#: Which sites and site sections to take or leave whatever their URLs say; the longest rule that fits wins.
SITE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
              ("block", "net/fr/"))


def _tokenizer(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids and a checksum of them."""
    packed = packing.pack_documents(docs, _tokenizer(SEQUENCE_VOCABULARY))
    return packed.select("doc_id", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_cost")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """How all documents are packed into sequences of at most 1,024 tokens; of the ids only the checksum."""
    return pack(read_table(spark, root, "documents")).drop("ids")


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether the rules keep it."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", quality_rules.repetition(F.col("text")).alias("r")).select("doc_id", "r.*")


def judged_by_site(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with ``site_quality``, from a classifier fitted on the labelled ones among them."""
    return site_quality.judge_documents(docs, site_quality.fit_on_labels(docs, read_table(spark, root, "labels")))


def site_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality by its own text and by its site."""
    docs = read_table(spark, root, "documents")
    return judged_by_site(spark, docs, root).select("doc_id", "source", "lang", "site_quality.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 50 or more words that occurred before."""
    docs = line_dedup.drop_repeated_passages(read_table(spark, root, "documents"))
    return docs.select("doc_id", "text", "n_removed_lines")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    text = html_text.extract_main_text(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents")
    coded = bpe.encode_and_decode(spark, F.col("text"), _tokenizer(WORD_VOCABULARY))
    return docs.select("doc_id", coded.alias("c")).select(
        "doc_id", "c.n_tokens", F.sha2("c.token_ids", 256).alias("ids_sha256"), F.sha2("c.decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to take by their URL: site rules first, then the vocabulary."""
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", url_filter.judge_urls(F.col("url"), SITE_RULES).alias("v")).select("page_id", "v.*")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and representative of every embedding at a cosine of 0.95 or more."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are bound most closely, over all documents."""
    return phrases.collocations(read_table(spark, root, "documents"))
