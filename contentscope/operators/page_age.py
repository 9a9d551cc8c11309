"""How a page's search traffic grows and fades with its age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentscope.operators.ordering import grouped_quantiles
from contentscope.session import new_work_path
from contentscope.sources.sinks import store_and_reload


def observed_blocks(clean: DataFrame, content: DataFrame, end: dt.date, days: int, late: int) -> DataFrame:
    """``content_type``, ``age_block``, its ``total`` and that of the page's block before, if observed too (``before``).

    A page is observed from the first block that begins at most ``late`` days
    before its first clean row, as long as blocks end by ``end``.
    """
    pages = content.select("content_hash_id", "content_type", F.col("content_created_at").alias("created"))
    rows = clean.select("content_hash_id", "report_date", F.col("gsc_impressions").alias("n")).join(pages, "content_hash_id")
    block = F.floor(F.datediff("report_date", "created") / days).cast("int")
    # Rows dated before a page was made fall into negative blocks. They count only for its first date.
    totals = rows.groupBy("content_hash_id", block.alias("age_block")).agg(F.sum("n").alias("n"), F.min("report_date").alias("first"))
    # Both uses below read the few totals, not the daily rows.
    totals = store_and_reload(clean.sparkSession, totals, new_work_path(clean.sparkSession, "age_block_totals"))
    seen = totals.groupBy("content_hash_id").agg(F.min("first").alias("first")).join(pages, "content_hash_id")
    from_block = F.greatest(F.ceil((F.datediff("first", "created") - late) / days), F.lit(0)).cast("int")
    to_block = (F.floor((F.datediff(F.lit(end), "created") + 1) / days) - 1).cast("int")
    blocks = (seen.withColumns({"from": from_block, "to": to_block}).where(F.col("from") <= F.col("to"))
              .select("content_hash_id", "content_type", F.explode(F.sequence("from", "to")).alias("age_block")))
    page = Window.partitionBy("content_hash_id").orderBy("age_block")
    return (blocks.join(totals.drop("first"), ["content_hash_id", "age_block"], "left")
            .withColumn("total", F.coalesce("n", F.lit(0)))
            .select("content_type", "age_block", "total", F.lag("total").over(page).alias("before")))


def page_age_curve(clean: DataFrame, content: DataFrame, end: dt.date, days: int = 30, late: int = 7) -> DataFrame:
    """Impressions per content type and block of ``days`` days since a page was made.

    Only time in which a page was tracked counts, so missing history never
    looks like missing traffic. ``ratio_to_previous`` compares the same pages in
    both blocks, which the mean doesn't, as fewer pages have reached a high age.
    """
    spark = clean.sparkSession
    key = F.concat_ws(":", "age_block", "content_type")
    rows = store_and_reload(spark, observed_blocks(clean, content, end, days, late).withColumn("key", key), new_work_path(spark, "age_blocks"))
    both = F.col("before").isNotNull()
    curve = rows.groupBy("key", "content_type", "age_block").agg(
        F.count("*").alias("pages"), (F.sum("total") / F.count("*")).alias("mean_impressions"),
        F.try_divide(F.sum(F.when(both, F.col("total"))), F.sum("before")).alias("ratio_to_previous"))
    medians = grouped_quantiles(rows, "key", "total", [0.5]).select("key", F.col("q0").alias("median_impressions"))
    return curve.join(medians, "key").select("content_type", "age_block", "pages", "mean_impressions", "median_impressions",
                                             "ratio_to_previous")
