"""Decline diagnosis: tell a real decline from its look-alikes.

A page whose impressions fell between two adjacent windows is classified by
rules evaluated in this order:

1. ``noise`` - too little prior volume to call anything, or the drop does
   not persist in both halves of the recent window;
2. ``absorbed_by_sibling`` - sibling pages of the same client (same target
   keyword, or the same head search query when the keyword is unknown)
   gained at least half of what the page lost;
3. ``seasonal`` - the rest of the client's site fell by a similar share, so
   demand dropped rather than this page;
4. ``real_decline`` - otherwise.

A page whose impressions held while clicks fell at a steady position is a
``click_loss`` (the results page changed, not the ranking). Other pages are
``no_decline``.

Windows end at the latest report date minus the late-data lag, so the still
incomplete last days never look like a drop. Repeated and restated daily rows
are collapsed per key (largest values) before summing. Everything is keyed
aggregation: per page, per sibling group and per client, joined back by key;
no pair of pages is ever formed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentscope.functions.numbers import safe_ratio
from contentscope.operators.warehouse import PAGE_KEYS, days_before, trailing

DIAGNOSES = ("real_decline", "absorbed_by_sibling", "seasonal", "click_loss", "noise", "no_decline")


@dataclass(frozen=True)
class DiagnosisRules:
    """Window lengths and thresholds of the diagnosis."""

    window_days: int = 30
    late_lag_days: int = 3
    drop_ratio: float = 0.8
    min_prior_impressions: int = 100
    absorbed_share: float = 0.5
    seasonal_ratio: float = 0.85
    steady_position: float = 1.0


def daily_key_max(daily: DataFrame) -> DataFrame:
    """One row per (date, client, page): repeated and restated rows collapsed to their largest values."""
    return daily.groupBy("report_date", *PAGE_KEYS).agg(
        F.max("gsc_impressions").alias("gsc_impressions"), F.max("gsc_clicks").alias("gsc_clicks"),
        F.max("gsc_avg_position").alias("gsc_avg_position"))


def page_windows(daily: DataFrame, end: dt.date, r: DiagnosisRules) -> DataFrame:
    """Per page: impressions, clicks and mean position of the prior and recent windows, recent halves split."""
    w = r.window_days
    half = w // 2
    rows = daily_key_max(trailing(daily, end, 2 * w))
    d = F.col("report_date")
    recent = d > F.lit(days_before(end, w))
    first_half = recent & (d <= F.lit(days_before(end, half)))
    second_half = d > F.lit(days_before(end, half))

    def s(c: str, cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("long")

    return rows.groupBy(*PAGE_KEYS).agg(
        s("gsc_impressions", ~recent).alias("imp_prior"), s("gsc_impressions", recent).alias("imp_recent"),
        s("gsc_clicks", ~recent).alias("clk_prior"), s("gsc_clicks", recent).alias("clk_recent"),
        F.avg(F.when(~recent, F.col("gsc_avg_position"))).alias("pos_prior"),
        F.avg(F.when(recent, F.col("gsc_avg_position"))).alias("pos_recent"),
        s("gsc_impressions", first_half).alias("_imp_h1"), s("gsc_impressions", second_half).alias("_imp_h2"))


def head_queries(queries: DataFrame) -> DataFrame:
    """Each page's top search query by 90-day impressions (ties to the larger query id)."""
    return queries.groupBy("client_hash_id", "content_hash_id").agg(
        F.max_by("query_hash_id", F.struct("impressions_90d", "query_hash_id")).alias("head_query"))


def diagnose(daily: DataFrame, content: DataFrame, queries: DataFrame, latest: dt.date,
             rules: DiagnosisRules = DiagnosisRules()) -> DataFrame:
    r = rules
    end = days_before(latest, r.late_lag_days)
    pages = page_windows(daily, end, r)
    keywords = content.select("content_hash_id", "keyword_hash_id").groupBy("content_hash_id").agg(
        F.max("keyword_hash_id").alias("keyword_hash_id"))
    pages = (pages.join(keywords, "content_hash_id", "left")
             .join(head_queries(queries), list(PAGE_KEYS), "left")
             .withColumn("sibling_key", F.coalesce(F.concat(F.lit("keyword:"), F.col("keyword_hash_id")),
                                                   F.concat(F.lit("query:"), F.col("head_query"))))
             .withColumn("_delta", F.col("imp_recent") - F.col("imp_prior"))).persist()
    # A page without keyword and query is on its own; its own key also keeps such pages from meeting in one task.
    own_key = F.coalesce("sibling_key", F.concat(F.lit("page:"), F.col("content_hash_id")))
    groups = (pages.where(F.col("sibling_key").isNotNull())
              .groupBy("client_hash_id", "sibling_key")
              .agg(F.sum("_delta").alias("_group_delta"), F.count(F.lit(1)).alias("_group_pages")))
    sites = pages.groupBy("client_hash_id").agg(F.sum("imp_prior").alias("_site_prior"),
                                                F.sum("imp_recent").alias("_site_recent"))
    df = (pages.withColumn("sibling_key", own_key).join(groups, ["client_hash_id", "sibling_key"], "left")
          .join(sites, "client_hash_id", "left"))
    sibling_gain = F.when(F.col("_group_pages") > 1, F.col("_group_delta") - F.col("_delta")).otherwise(F.lit(0))
    other_prior = F.col("_site_prior") - F.col("imp_prior")
    other_recent = F.col("_site_recent") - F.col("imp_recent")
    site_ratio = safe_ratio(other_recent, other_prior)
    prior, recent = F.col("imp_prior"), F.col("imp_recent")
    dropped = recent < F.lit(r.drop_ratio) * prior
    # Both halves of the recent window must stay below the prior level scaled to their length.
    half_prior = prior.cast("double") / F.lit(2.0)
    persistent = ((F.col("_imp_h1") < F.lit(r.drop_ratio) * half_prior)
                  & (F.col("_imp_h2") < F.lit(r.drop_ratio) * half_prior))
    loss = (prior - recent).cast("double")
    absorbed = sibling_gain >= F.lit(r.absorbed_share) * loss
    seasonal = F.coalesce(site_ratio < F.lit(r.seasonal_ratio), F.lit(False))
    clicks_fell = F.col("clk_recent") < F.lit(r.drop_ratio) * F.col("clk_prior")
    steady = F.coalesce(F.abs(F.col("pos_recent") - F.col("pos_prior")) <= F.lit(r.steady_position), F.lit(False))
    diagnosis = (F.when(dropped & (prior < r.min_prior_impressions), "noise")
                 .when(dropped & ~persistent, "noise")
                 .when(dropped & absorbed, "absorbed_by_sibling")
                 .when(dropped & seasonal, "seasonal")
                 .when(dropped, "real_decline")
                 .when(clicks_fell & steady & (F.col("clk_prior") >= F.lit(r.min_prior_impressions // 10)),
                       "click_loss")
                 .otherwise("no_decline"))
    return df.select(
        *PAGE_KEYS, "imp_prior", "imp_recent", "clk_prior", "clk_recent", "pos_prior", "pos_recent",
        safe_ratio(F.lit(100.0) * (recent - prior), prior).alias("impression_change_pct"),
        sibling_gain.cast("long").alias("sibling_gain"),
        (safe_ratio(F.lit(100.0) * (other_recent - other_prior), other_prior)).alias("site_change_pct"),
        diagnosis.alias("diagnosis"))
