"""Jobs over the page snapshot export: preparation and the baseline queue.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs that the pipeline persists (prepared features, the baseline
queue) write to a fresh folder under the session's checkpoint directory and
continue from the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentscope.operators.cleaning import prepare_features
from contentscope.operators.ordering import asc
from contentscope.operators.scoring import BASELINE_QUEUE_COLUMNS, baseline_queue
from contentscope.session import new_work_path
from contentscope.sources.sinks import store_and_reload, write_metrics, write_ordered_csv
from contentscope.sources.warehouse import SNAPSHOT_TABLE, read_table


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The raw export: one text row per exported line."""
    return read_table(spark, root, SNAPSHOT_TABLE)


def prepared_pages(spark: SparkSession, root: str) -> DataFrame:
    """Prepared features, cached for the several passes that ranks and fits make."""
    return prepare_features(read_snapshot(spark, root)).persist()


def prepare_snapshot_features(spark: SparkSession, root: str) -> DataFrame:
    """Clean the export into one typed, eligible, labelled row per page.

    Writes the prepared table and a row-count record (lines before and after
    cleaning) and returns the stored table.
    """
    raw = read_snapshot(spark, root)
    prepared = store_and_reload(spark, prepare_features(raw), new_work_path(spark, "prepared_features"))
    counts = spark.createDataFrame(
        [("prepare", "raw_rows", float(raw.count())), ("prepare", "prepared_rows", float(prepared.count()))],
        "model string, metric string, value double")
    write_metrics(counts, new_work_path(spark, "prepare_counts"))
    return prepared


def baseline_queue_of(spark: SparkSession, root: str) -> DataFrame:
    """The baseline queue, cached, for jobs that evaluate or summarise it."""
    return baseline_queue(prepared_pages(spark, root)).persist()


def baseline_refresh_queue(spark: SparkSession, root: str) -> DataFrame:
    """Rank prepared pages by the rule score with reasons and an action; export in rank order."""
    queue = baseline_queue(prepared_pages(spark, root))
    stored = store_and_reload(spark, queue, new_work_path(spark, "baseline_queue"), order=[asc("baseline_rank")])
    write_ordered_csv(stored, new_work_path(spark, "baseline_queue_csv"), BASELINE_QUEUE_COLUMNS,
                      [asc("baseline_rank")])
    return stored.select(*BASELINE_QUEUE_COLUMNS)


def label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines before cleaning, rows after, positives and the positive rate."""
    raw_rows = read_snapshot(spark, root).count()
    prepared = prepared_pages(spark, root).agg(
        F.count(F.lit(1)).alias("prepared_rows"),
        F.coalesce(F.sum("is_declining_label"), F.lit(0)).cast("long").alias("positives"))
    return prepared.select(
        F.lit(raw_rows).cast("long").alias("raw_rows"), "prepared_rows", "positives",
        F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("prepared_rows").cast("double")),
                   F.lit(0.0)).alias("positive_rate"))
