"""Data-check jobs: grain, missingness, coverage, density, reconciliation, profiles, overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentscope.operators import audits as A
from contentscope.operators.splits import client_key, client_order
from contentscope.plans.snapshot import read_snapshot
from contentscope.sources.warehouse import latest_report_date, read_daily, read_table


def daily_grain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact keys stored more than once, with their number of distinct versions."""
    return A.grain_violations(read_daily(spark, root))


def daily_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Null rate of every daily fact column, overall and per month."""
    return A.missingness(read_daily(spark, root))


def client_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per client: rows, pages, date range and rows dated before its tracking start."""
    return A.client_date_coverage(read_daily(spark, root), read_table(spark, root, "dim_clients"))


def metric_density(spark: SparkSession, root: str) -> DataFrame:
    """How many daily rows actually carry each metric."""
    return A.metric_density(read_daily(spark, root))


def reconcile_query_totals(spark: SparkSession, root: str) -> DataFrame:
    """Query-table page totals against their shares and against the daily fact."""
    daily = read_daily(spark, root)
    return A.reconcile_queries(read_table(spark, root, "fact_content_query"), daily, latest_report_date(daily))


def daily_distribution_profile(spark: SparkSession, root: str) -> DataFrame:
    """Describe each numeric daily column and expose its heavy tail."""
    return A.distribution_profile(read_daily(spark, root))


def cross_client_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """URLs and keywords under more than one client, which would leak across a client split."""
    return A.cross_client_keys(read_table(spark, root, "dim_content"))


def analytics_flag_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Analytics metrics against the three-valued availability flag."""
    return A.analytics_flag_consistency(read_daily(spark, root))


def snapshot_grain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Page ids exported more than once in the snapshot."""
    return A.snapshot_grain(read_snapshot(spark, root))


def snapshot_missing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Which numeric snapshot fields were present before any zero-filling."""
    return A.presence_flags(read_snapshot(spark, root))


def holdout_key_overlap(spark: SparkSession, root: str, frac: float = 0.2, seed: int = 42) -> DataFrame:
    """URL and keyword hashes carried by pages on both sides of a client holdout of the content table.

    Pages are split by holding out the first max(1, round(frac * clients))
    clients of the seeded order; any key on both sides would let a model see
    a held-out client's page through another client's copy.
    """
    content = read_table(spark, root, "dim_content")
    order = client_order(content, "client_hash_id", seed)
    n_test = max(1, int(round(frac * order.count())))
    split = (content.withColumn("_client", client_key(F.col("client_hash_id")))
             .join(order, "_client")
             .withColumn("split", F.when(F.col("_client_rank") <= n_test, "test").otherwise("train")))
    return A.split_overlap(split, "split", ["url_hash_id", "keyword_hash_id"]).withColumn(
        "key_type", F.regexp_replace("key_type", "_hash_id$", "")).select(
        "key_type", "key_value", "train_pages", "test_pages")
