"""Would the rule-based review queue have put declining pages first on past dates?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentscope.operators.metrics import precision_at_k
from contentscope.operators.scoring import baseline_scores
from contentscope.operators.warehouse import page_90d_rates, sum0_when
from contentscope.session import new_work_path
from contentscope.sources.sinks import store_and_reload
from contentscope.sources.warehouse import date_window, days_before


def pages_as_of(daily: DataFrame, content: DataFrame, cutoff: dt.date, days: int = 30) -> DataFrame:
    """What the rules see of each page on ``cutoff``, and its impressions ``days`` before (``recent``) and after (``ahead``)."""
    key = ("content_hash_id",)
    rates = page_90d_rates(daily, cutoff, keys=key).select(*key, "impressions_90d", "avg_position").where("impressions_90d > 0")
    around = (daily.where(date_window(days_before(cutoff, days), days_before(cutoff, -days))).groupBy(*key)
              .agg(sum0_when("gsc_impressions", F.col("report_date") <= F.lit(cutoff)).alias("recent"),
                   sum0_when("gsc_impressions", F.col("report_date") > F.lit(cutoff)).alias("ahead")))
    stale = F.greatest(F.coalesce(F.datediff(F.lit(cutoff), "content_updated_at"), F.lit(0)), F.lit(0))
    pages = (content.where(F.col("content_created_at") <= F.lit(days_before(cutoff, 90)))
             .select(*key, stale.cast("long").alias("days_since_last_update"), F.coalesce("word_count", F.lit(0)).alias("word_count")))
    return pages.join(rates, [*key]).join(around, [*key], "left").fillna(0, ["recent", "ahead"])


def queue_backtest(daily: DataFrame, content: DataFrame, end: dt.date, cutoffs: int = 6, days: int = 30,
                   least: int = 100) -> DataFrame:
    """Per past cutoff and k, how many of the queue's first k pages declined, beside the share among all judged pages.

    Pages are scored only from what was known on the cutoff. Those with at least
    ``least`` impressions in the ``days`` before are judged: one has declined if
    the ``days`` after it brought less than 0.8 times as many.
    """
    spark = daily.sparkSession
    found = []
    for i in range(1, cutoffs + 1):
        cutoff = days_before(end, i * days)
        pages = store_and_reload(spark, pages_as_of(daily, content, cutoff, days), new_work_path(spark, "pages_as_of"))
        judged = (baseline_scores(pages).where(F.col("recent") >= least)
                  .select("content_hash_id", F.round("baseline_refresh_score", 9).alias("score"),
                          (5 * F.col("ahead") < 4 * F.col("recent")).cast("int").alias("declined")))
        judged = store_and_reload(spark, judged, new_work_path(spark, "judged_pages"))
        n, rate = judged.agg(F.count("*"), F.coalesce(F.avg("declined"), F.lit(0.0))).first()
        found += [(cutoff, k, n, precision, rate)  # one row for each k
                  for k, precision in precision_at_k(judged, "declined", "score", tie="content_hash_id").collect()]
    return spark.createDataFrame(found, "cutoff_date date, k int, pages long, precision double, base_rate double")
