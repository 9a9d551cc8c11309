"""Trust in what was delivered: one clean row per date and page, and exports checked against the daily facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentscope.operators.warehouse import DAILY_COLUMNS, page_90d_rates, page_tiers, trend_class
from contentscope.session import new_work_path
from contentscope.sources.sinks import store_and_reload
from contentscope.sources.warehouse import days_before

#: What identifies a row of the daily fact.
DAILY_KEYS = ("report_date", "client_hash_id", "content_hash_id")


def checked_daily(daily: DataFrame, clients: DataFrame, end: dt.date, lag: int = 3, reused: bool = False) -> DataFrame:
    """The distinct daily rows, each with ``reasons`` for setting it aside (empty for a clean row).

    ``restated``: its key has several versions, and nothing tells which is
    right. ``before_tracking``: dated before its client's search tracking.
    ``too_fresh``: in the last ``lag`` days up to ``end``, which still change.
    ``month`` is taken from the date, whatever was delivered.

    Few keys occur more than once. Their hashes are looked up first, so that only
    rows with such a hash are shuffled to be compared. If the result is ``reused``,
    they are stored, so that they are found and compared only once.
    """
    rows = daily.withColumns({"month": F.date_format("report_date", "yyyy-MM"), "_key": F.xxhash64(*DAILY_KEYS)})
    repeated = repeated_keys(rows)
    single = rows.join(repeated, "_key", "left_anti").select(*DAILY_COLUMNS, F.lit(1).alias("_versions"))
    # Dealt out by key first, so that one shuffle serves both steps and no task looks for copies that lie in other splits.
    several = (rows.join(repeated, "_key", "left_semi").select(*DAILY_COLUMNS).repartition(*DAILY_KEYS).distinct()
               .withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(*DAILY_KEYS))))
    if reused:
        several = store_and_reload(daily.sparkSession, several, new_work_path(daily.sparkSession, "repeated_rows"))
    starts = clients.select("client_hash_id", "gsc_data_start")
    reasons = F.array_compact(F.array(
        F.when(F.col("_versions") > 1, "restated"),
        F.when(F.col("report_date") < F.col("gsc_data_start"), "before_tracking"),
        F.when(F.col("report_date") > F.lit(days_before(end, lag)), "too_fresh")))
    return single.union(several).join(starts, "client_hash_id", "left").select(*DAILY_COLUMNS, reasons.alias("reasons"))


#: Up to so many hashes are sent to every executor (some 100 MB). With more, rows are shuffled to them.
SENT_KEYS = 4_000_000

#: Hashes that one task counts. They take ten times the room in memory that they take when shuffled, so Spark's own
#: choice, which goes by the latter, gives a task more than it can hold.
COUNTED_KEYS = 1_000_000


def repeated_keys(rows: DataFrame) -> DataFrame:
    """The values of ``_key`` that occur more than once, stored. Nothing but ``_key`` is shuffled."""
    spark = rows.sparkSession
    # Dealt out before they are counted: most keys are single, so counting within the input's splits would only fill memory.
    parts = -(-rows.count() // COUNTED_KEYS) or 1
    counts = rows.select("_key").repartition(parts, "_key").groupBy("_key").agg(F.count(F.lit(1)).alias("n"))
    found = store_and_reload(spark, counts.where("n > 1").select("_key"), new_work_path(spark, "repeated_keys"))
    return F.broadcast(found) if found.count() <= SENT_KEYS else found


TOTAL_FIELDS = ("impressions_90d", "clicks_90d", "pageviews_90d", "sessions_90d", "engaged_sessions_90d",
                "scroll_events_90d", "ai_sessions_90d", "days_with_impressions", "days_with_sessions",
                "impressions_last_30d", "impressions_prev_30d")
TIER_FIELDS = ("age_tier", "freshness_tier", "word_count_tier", "char_count_tier", "impression_tier", "position_tier",
               "trend_direction")


def reconcile_snapshot(exported: DataFrame, id_map: DataFrame, daily: DataFrame, content: DataFrame,
                       clients: DataFrame, end: dt.date) -> DataFrame:
    """Each field of each exported page beside its value rebuilt from the daily facts, with a ``status``.

    A page's daily rows are found by its id alone, as an export may name another
    client. Pages that aren't mapped or that the warehouse no longer holds are
    listed too, with nothing to compare.
    """
    key = ["content_hash_id"]
    rates = page_90d_rates(daily, end, keys=key)
    rebuilt = (page_tiers(content, clients, rates, end, key).join(rates, key, "left")
               .join(trend_class(daily, end, keys=key), key, "left")
               .select(*key, *[F.coalesce(c, F.lit(0)).cast("string").alias(f"_{c}") for c in TOTAL_FIELDS],
                       *[F.col(c).alias(f"_{c}") for c in TIER_FIELDS if c != "trend_direction"],
                       F.coalesce("trend_direction", F.lit("flat")).alias("_trend_direction"), F.lit(True).alias("_known")))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("exported"),
                                F.col(f"_{c}").alias("rebuilt")) for c in (*TOTAL_FIELDS, *TIER_FIELDS)])
    status = (F.when(F.col("content_hash_id").isNull(), "unmapped").when(F.col("_known").isNull(), "unknown_page")
              .when(F.col("exported").eqNullSafe(F.col("rebuilt")), "match").otherwise("mismatch"))
    return (exported.join(id_map, "content_id", "left").join(rebuilt, key, "left")
            .select("content_id", "content_hash_id", "_known", F.inline(fields))
            .select("content_id", "field", "content_hash_id", "exported", "rebuilt", status.alias("status")))
