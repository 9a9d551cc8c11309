"""From raw documents to packed training sequences, in stages that each write a table.

A stage gets the documents that its predecessor kept and returns those it keeps,
with the same columns; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentscope.llm import jobs, line_dedup, quality_rules, simhash
from contentscope.session import new_work_path
from contentscope.sources.warehouse import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out texts that are too short or repeat themselves too much."""
    return docs.where(quality_rules.repetition(F.col("text"))["kept"])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that their text and site mark as poor."""
    return jobs.judged_by_site(spark, docs, sf_dir).where("site_quality.kept").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves each long passage only where it first occurs; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_repeated_passages(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return jobs.pack(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("simhash near-dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` under ``sf_dir``, each reading what the last one wrote."""
    rows = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
