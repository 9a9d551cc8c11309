"""Page-level features from the daily fact and the query mix.

Windows are anchored on the table's latest report date, resolved once and
passed as a literal so the date filter reaches the Parquet scan. Per-page aggregates
group by ``(client, page)`` and are partly summed before the shuffle, so even
the client holding a third of the rows spreads over many small groups.
Dimensions are joined after aggregating; Spark chooses how from their sizes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentscope.functions import tiers
from contentscope.functions.numbers import pct, safe_ratio
from contentscope.sources.warehouse import date_window, days_before

PAGE_KEYS = ("client_hash_id", "content_hash_id")

DAILY_COLUMNS = ("report_date", "client_hash_id", "content_hash_id", "gsc_impressions", "gsc_clicks",
                 "gsc_avg_position", "sessions", "pageviews", "users", "engaged_sessions", "scroll_events",
                 "sessions_ai", "gsc_data_available", "ga4_data_available", "month")

ANALYTICS_METRICS = ("sessions", "pageviews", "users", "engaged_sessions", "scroll_events", "sessions_ai")


def trailing(daily: DataFrame, end: dt.date, days: int) -> DataFrame:
    """Rows with ``end - days < report_date <= end``."""
    return daily.where(date_window(days_before(end, days), end))


def distinct_days(when: Column, end: dt.date, days: int) -> Column:
    """How many of the ``days`` up to ``end`` have a row for which ``when`` holds.

    Each day is a bit, so rows are combined before the shuffle, unlike with a distinct count.
    """
    ago = F.datediff(F.lit(end), F.col("report_date"))
    total = F.lit(0)
    for start in range(0, days, 60):
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), ago - start)
        here = F.when(when & ago.between(start, min(days, start + 60) - 1), bit)
        total = total + F.coalesce(F.bit_count(F.bit_or(here)), F.lit(0))
    return total.cast("long")


def sum0(c: str) -> Column:
    """Sum with nulls skipped, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its stored row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def client_roster(clients: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the earliest search tracking start (nulls last)."""
    top = clients.orderBy(F.col("gsc_data_start").asc_nulls_last(), F.col("client_hash_id")).limit(k)
    w = Window.orderBy(F.col("gsc_data_start").asc_nulls_last(), F.col("client_hash_id"))
    # The window runs over at most k rows that the limit already gathered.
    return top.select(F.row_number().over(w).alias("roster_rank"), "client_hash_id", "access_profile",
                      "gsc_data_start", "ga4_data_start")


def history_coverage(clients: DataFrame, days: int = 365) -> DataFrame:
    """Clients whose search history starts at least ``days`` before the latest client start."""
    anchor = clients.agg(F.max("gsc_data_start")).first()[0]
    covered = (F.col("gsc_data_start") <= F.lit(days_before(anchor, days))) if anchor else F.lit(False)
    return clients.agg(
        F.lit(anchor).cast("date").alias("anchor_date"),
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.coalesce(covered, F.lit(False))).alias("covered_clients"))


def momentum_features(daily: DataFrame, end: dt.date, days: int = 30, min_prev: int = 100) -> DataFrame:
    """Last ``days`` against the ``days`` before, per page; pages with enough prior impressions."""
    last = F.col("report_date") > F.lit(days_before(end, days))
    return (trailing(daily, end, 2 * days)
            .groupBy(*PAGE_KEYS)
            .agg(sum0_when("gsc_impressions", last).alias("imp_last30"),
                 sum0_when("gsc_clicks", last).alias("clk_last30"),
                 F.avg(F.when(last, F.col("gsc_avg_position"))).alias("pos_last30"),
                 sum0_when("gsc_impressions", ~last).alias("imp_prev30"))
            .where(F.col("imp_prev30") >= min_prev))


def sum0_when(c: str, cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("long")


def query_mix(queries: DataFrame) -> DataFrame:
    """Per page: query diversity and concentration over the fixed 90-day window.

    Page-level values repeat on every query row, so one is taken, never summed.
    """
    return (queries.groupBy("content_hash_id")
            .agg(F.max("content_visible_query_count").alias("visible_queries"),
                 F.max("rare_impressions_share").alias("rare_share"),
                 F.max("anonymized_impressions_share").alias("anon_share"),
                 F.max("impressions_90d").alias("top_query_impressions"),
                 F.sum("impressions_90d").alias("kept_impressions"))
            .withColumn("top_query_share", safe_ratio(F.col("top_query_impressions"), F.col("kept_impressions"))))


def momentum_training_table(momentum: DataFrame, mix: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Momentum rows with their query mix, labelled declining when last < ratio * previous."""
    features = ("imp_prev30", "visible_queries", "rare_share", "anon_share", "top_query_share")
    joined = momentum.join(mix.drop("top_query_impressions", "kept_impressions"), "content_hash_id", "left")
    return (joined
            .withColumn("is_declining", momentum_label(F.col("imp_last30"), F.col("imp_prev30"), ratio))
            .dropna(subset=list(features))
            .select(*PAGE_KEYS, "imp_last30", "clk_last30", "pos_last30", "imp_prev30", "visible_queries",
                    "rare_share", "anon_share", "top_query_share", "is_declining"))


def momentum_label(last: Column, prev: Column, ratio: float = 0.8) -> Column:
    """1 when ``last < ratio * prev``, strictly."""
    return F.coalesce((last < F.lit(ratio) * prev).cast("int"), F.lit(0))


def page_90d_rates(daily: DataFrame, end: dt.date, days: int = 90, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Per page, as identified by ``keys``: window totals, active days and the derived percentage rates."""
    totals = trailing(daily, end, days).groupBy(*keys).agg(
        sum0("gsc_impressions").alias("impressions_90d"), sum0("gsc_clicks").alias("clicks_90d"),
        sum0("sessions").alias("sessions_90d"), sum0("pageviews").alias("pageviews_90d"),
        sum0("engaged_sessions").alias("engaged_sessions_90d"), sum0("scroll_events").alias("scroll_events_90d"),
        sum0("sessions_ai").alias("ai_sessions_90d"),
        distinct_days(F.col("gsc_impressions") > 0, end, days).alias("days_with_impressions"),
        distinct_days(F.col("sessions") > 0, end, days).alias("days_with_sessions"),
        F.sum(F.round(F.col("gsc_avg_position") * 10000).cast("long")).alias("pos_sum"),
        F.count("gsc_avg_position").alias("pos_n"))
    return totals.select(
        *keys, "impressions_90d", "clicks_90d", "sessions_90d", "pageviews_90d", "engaged_sessions_90d",
        "scroll_events_90d", "ai_sessions_90d", "days_with_impressions", "days_with_sessions",
        pct(F.col("clicks_90d"), F.col("impressions_90d")).alias("ctr"),
        pct(F.col("engaged_sessions_90d"), F.col("sessions_90d")).alias("engagement_rate"),
        pct(F.col("scroll_events_90d"), F.col("pageviews_90d")).alias("scroll_rate"),
        pct(F.col("ai_sessions_90d"), F.col("sessions_90d")).alias("ai_traffic_pct"),
        mean_position_1dp(F.col("pos_sum"), F.col("pos_n")).alias("avg_position"))


def mean_position_1dp(sum_e4: Column, n: Column) -> Column:
    """Mean position rounded half up to 1 decimal, 0 when there is none.

    Positions are summed as integers in units of 1e-4, so the mean and its
    rounding are exact: a mean of exactly x.x5 always rounds up, whatever the
    order in which rows were added.
    """
    return F.when(n > 0, F.floor((sum_e4 + F.lit(500) * n) / (F.lit(1000) * n)) / F.lit(10.0)).otherwise(F.lit(0.0))


def trend_direction(last: Column, prev: Column, up: float = 1.2, down: float = 0.8) -> Column:
    """flat, new, up, down or stable, compared on the exact counts."""
    return (F.when((prev == 0) & (last == 0), "flat")
            .when(prev == 0, "new")
            .when(last > F.lit(up) * prev, "up")
            .when(last < F.lit(down) * prev, "down")
            .otherwise("stable"))


def trend_class(daily: DataFrame, end: dt.date, days: int = 30, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Impressions of the last ``days`` against the ``days`` before, classified."""
    last = F.col("report_date") > F.lit(days_before(end, days))
    sums = (trailing(daily, end, 2 * days).groupBy(*keys)
            .agg(sum0_when("gsc_impressions", last).alias("impressions_last_30d"),
                 sum0_when("gsc_impressions", ~last).alias("impressions_prev_30d")))
    lst, prv = F.col("impressions_last_30d"), F.col("impressions_prev_30d")
    return sums.select(*keys, "impressions_last_30d", "impressions_prev_30d",
                       pct(lst - prv, prv, 1).alias("trend_pct"),
                       trend_direction(lst, prv).alias("trend_direction"))


def page_tiers(content: DataFrame, clients: DataFrame, rates: DataFrame, end: dt.date,
               keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Every dim_content page bucketed by age, freshness, length, visibility and position; ``keys`` find its rates."""
    age = F.datediff(F.lit(end), F.col("content_created_at")).cast("long")
    stale = F.datediff(F.lit(end), F.col("content_updated_at")).cast("long")
    owners = clients.select("client_hash_id", F.col("gsc_data_start").isNotNull().alias("_tracked"))
    page_rates = rates.select(*keys, "impressions_90d", "avg_position")
    df = (content.select("content_hash_id", "client_hash_id", "content_created_at", "content_updated_at",
                         "word_count", "char_count")
          .join(owners, "client_hash_id", "left")
          .join(page_rates, list(keys), "left"))
    return df.select(
        "content_hash_id",
        age.alias("content_age_days"),
        stale.alias("days_since_last_update"),
        tiers.age_tier(age).alias("age_tier"),
        tiers.age_tier_order(age).alias("age_tier_order"),
        tiers.freshness_tier(stale).alias("freshness_tier"),
        tiers.word_count_tier(F.col("word_count")).alias("word_count_tier"),
        tiers.char_count_tier(F.col("char_count")).alias("char_count_tier"),
        tiers.impression_tier(F.col("impressions_90d"), F.col("_tracked")).alias("impression_tier"),
        tiers.position_tier(F.col("avg_position")).alias("position_tier"))


def client_window_totals(daily: DataFrame, clients: DataFrame, end: dt.date, days: int = 90) -> DataFrame:
    """90-day page totals over a window that never starts before the client's tracking start."""
    earliest = days_before(end, days - 1)
    starts = clients.select("client_hash_id", "gsc_data_start")
    window_start = F.greatest(F.lit(earliest), F.coalesce(F.col("gsc_data_start"), F.lit(earliest)))
    rows = (trailing(daily, end, days)
            .join(starts, "client_hash_id", "left")
            .withColumn("window_start", window_start)
            .where(F.col("report_date") >= F.col("window_start")))
    return (rows.groupBy(*PAGE_KEYS, "window_start")
            .agg(F.sum("gsc_impressions").alias("impressions"), F.sum("gsc_clicks").alias("clicks"),
                 F.sum("sessions").alias("sessions"))
            .select(*PAGE_KEYS, "window_start",
                    (F.datediff(F.lit(end), F.col("window_start")) + 1).cast("int").alias("window_days"),
                    F.col("impressions").cast("long"), F.col("clicks").cast("long"),
                    F.col("sessions").cast("long")))


def star_join(daily: DataFrame, content: DataFrame, clients: DataFrame) -> DataFrame:
    """Every fact row with its page and client attributes; absent keys give nulls."""
    pages = content.select("content_hash_id", "content_type", "main_intent", "keyword_hash_id", "url_hash_id")
    owners = clients.select("client_hash_id", "access_profile", "gsc_data_start",
                                            "ga4_data_start")
    return (daily.join(pages, "content_hash_id", "left")
            .join(owners, "client_hash_id", "left")
            .select(*DAILY_COLUMNS, "content_type", "main_intent", "keyword_hash_id", "url_hash_id",
                    "access_profile", "gsc_data_start", "ga4_data_start"))


def fresh_day_trim(daily: DataFrame, export_date: dt.date, lag: int = 3) -> DataFrame:
    """Drop the last ``lag`` report days before ``export_date``, which are still incomplete."""
    return daily.where(date_window(None, days_before(export_date, lag)))


def latest_months(daily: DataFrame, count: int = 2) -> list[str]:
    """The ``count`` latest month values present (a bounded, distinct list)."""
    rows = daily.select("month").distinct().orderBy(F.col("month").desc()).limit(count).collect()
    return [r[0] for r in rows]


def weighted_ctr_by_type(daily: DataFrame, content: DataFrame, end: dt.date, days: int = 90) -> DataFrame:
    """CTR per content type as a ratio of sums; pages are aggregated before the join."""
    pages = (trailing(daily, end, days).groupBy("content_hash_id")
             .agg(F.sum("gsc_impressions").alias("imp"), F.sum("gsc_clicks").alias("clk")))
    types = content.select("content_hash_id", "content_type")
    return (pages.join(types, "content_hash_id", "left")
            .groupBy("content_type")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("imp").cast("long").alias("impressions"),
                 F.sum("clk").cast("long").alias("clicks"))
            .withColumn("ctr", pct(F.col("clicks"), F.col("impressions"), None)))


def ai_referral_segments(daily: DataFrame, content: DataFrame, end: dt.date, days: int = 90) -> DataFrame:
    """Segments ranked by the share of sessions referred by AI assistants, without a classifier."""
    measured = trailing(daily, end, days).where(F.col("ga4_data_available").eqNullSafe(True))
    pages = measured.groupBy("content_hash_id").agg(
        F.sum("sessions").alias("ses"), F.sum("sessions_ai").alias("ai"),
        F.max(F.coalesce((F.col("sessions_ai") > 0).cast("int"), F.lit(0))).alias("has_ai"))
    segments = content.select("content_hash_id", "content_type", "main_intent")
    seg = (pages.join(segments, "content_hash_id", "left")
           .groupBy("content_type", "main_intent")
           .agg(F.sum("ses").cast("long").alias("sessions"), F.sum("ai").cast("long").alias("ai_sessions"),
                F.sum("has_ai").cast("long").alias("pages_with_ai"))
           .withColumn("ai_share", safe_ratio(F.col("ai_sessions"), F.col("sessions"))))
    # One row per segment: the category domains bound this window's size.
    w = Window.orderBy(F.col("ai_share").desc_nulls_last(), F.col("sessions").desc_nulls_last(),
                       F.col("content_type").asc_nulls_last(), F.col("main_intent").asc_nulls_last())
    return seg.select("content_type", "main_intent", "sessions", "ai_sessions", "ai_share", "pages_with_ai",
                      F.row_number().over(w).alias("segment_rank"))


def daily_shape_features(daily: DataFrame, end: dt.date, days: int = 90) -> DataFrame:
    """Per page: active days, position volatility and the weekend share of impressions."""
    weekend = F.dayofweek("report_date").isin(1, 7)
    return (trailing(daily, end, days).groupBy(*PAGE_KEYS)
            .agg(distinct_days(F.lit(True), end, days).alias("active_days"),
                 F.stddev_samp("gsc_avg_position").alias("position_volatility"),
                 F.sum(F.when(weekend, F.col("gsc_impressions")).otherwise(F.lit(0))).alias("_weekend"),
                 F.sum("gsc_impressions").alias("_all"))
            .select(*PAGE_KEYS, F.col("active_days").cast("long"), "position_volatility",
                    safe_ratio(F.col("_weekend"), F.col("_all")).alias("weekend_share")))


def default_cutoffs(end: dt.date, steps: Sequence[int] = (30, 60, 90, 120)) -> list[dt.date]:
    return [days_before(end, s) for s in steps]


def forward_window_labels(daily: DataFrame, end: dt.date, cutoffs: Sequence[dt.date], back: int = 90,
                          ahead: int = 30, ratio_down: float = 0.8, ratio_up: float = 1.2) -> DataFrame:
    """Features up to each cutoff and labels strictly after it, per page and cutoff.

    One scan sums each page's rows for all cutoffs at once; a page's row is
    then split by cutoff. Cutoffs before which a page has no rows are left out.
    """
    late = [c for c in cutoffs if c + dt.timedelta(days=ahead) > end]
    if late:
        raise ValueError(f"cutoffs {late} leave less than {ahead} days of labels before {end}")
    d = F.col("report_date")
    sums, by_cutoff = [], []
    for i, cutoff in enumerate(cutoffs):
        def within(first: int, last: int) -> Column:
            """Days after ``cutoff - first`` up to ``cutoff - last``."""
            return (d > F.lit(days_before(cutoff, first))) & (d <= F.lit(days_before(cutoff, last)))

        found = {"_back_rows": F.count_if(within(back, 0)), "imp_back90": sum0_when("gsc_impressions", within(back, 0)),
                 "clk_back90": sum0_when("gsc_clicks", within(back, 0)),
                 "imp_prior30": sum0_when("gsc_impressions", within(60, 30)),
                 "imp_recent30": sum0_when("gsc_impressions", within(30, 0)),
                 "imp_ahead30": sum0_when("gsc_impressions", within(0, -ahead))}
        sums += [column.alias(f"{name}_{i}") for name, column in found.items()]
        by_cutoff.append(F.struct(F.lit(cutoff).alias("cutoff_date"), *[F.col(f"{name}_{i}").alias(name) for name in found]))
    window = date_window(days_before(min(cutoffs), back), max(cutoffs) + dt.timedelta(days=ahead))
    sums = (daily.where(window).groupBy(*PAGE_KEYS).agg(*sums)
            .select(*PAGE_KEYS, F.inline(F.array(*by_cutoff))).where(F.col("_back_rows") > 0))
    ahead_, recent, prior = F.col("imp_ahead30"), F.col("imp_recent30"), F.col("imp_prior30")
    return sums.select(
        *PAGE_KEYS, "cutoff_date", "imp_back90", "clk_back90", "imp_prior30", "imp_recent30", "imp_ahead30",
        (ahead_ < F.lit(ratio_down) * recent).cast("int").alias("is_declining"),
        (ahead_ > F.lit(ratio_up) * recent).cast("int").alias("is_growing"),
        ((recent < F.lit(ratio_down) * prior) & (ahead_ >= prior)).cast("int").alias("is_recovering"))


def time_split(rows: DataFrame, latest_cutoff: dt.date, horizon: int = 30) -> DataFrame:
    """test = the latest cutoff; train = cutoffs at least one label horizon earlier; else gap."""
    c = F.col("cutoff_date")
    return rows.select(*PAGE_KEYS, "cutoff_date",
                       F.when(c == F.lit(latest_cutoff), "test")
                       .when(c <= F.lit(days_before(latest_cutoff, horizon)), "train")
                       .otherwise("gap").alias("split"))


#: Columns of the page snapshot, in export order.
SNAPSHOT_COLUMNS = (
    "content_id", "client_id", "search_volume", "competition", "cpc", "competition_level", "content_type",
    "main_intent", "word_count", "char_count", "provider_used", "model_used", "content_age_days",
    "days_since_last_update", "impressions_90d", "clicks_90d", "pageviews_90d", "sessions_90d", "users_90d",
    "engaged_sessions_90d", "ai_sessions_90d", "scroll_events_90d", "days_with_impressions", "days_with_sessions",
    "impressions_last_30d", "clicks_last_30d", "sessions_last_30d", "impressions_prev_30d", "clicks_prev_30d",
    "sessions_prev_30d", "ctr", "engagement_rate", "scroll_rate", "ai_traffic_pct", "avg_position", "trend_pct",
    "age_tier_order", "age_tier", "freshness_tier", "word_count_tier", "char_count_tier", "impression_tier",
    "position_tier", "trend_direction")


def page_snapshot(daily: DataFrame, content: DataFrame, clients: DataFrame, end: dt.date,
                  days: int = 90, recent: int = 30) -> DataFrame:
    """The 44-column page snapshot as of ``end``: one row per page of the content dimension.

    One pass over the trailing window sums each page's rows before they are
    shuffled, with conditional sums for the two 30-day windows. Page and client
    attributes are joined after aggregating; pages without traffic get zero
    totals, null rates and the ``no_data`` / ``none`` tiers.
    """
    last_start, prev_start = days_before(end, recent), days_before(end, 2 * recent)
    d = F.col("report_date")
    last, prev = d > F.lit(last_start), (d > F.lit(prev_start)) & (d <= F.lit(last_start))
    totals = trailing(daily, end, days).groupBy(*PAGE_KEYS).agg(
        sum0("gsc_impressions").alias("impressions_90d"), sum0("gsc_clicks").alias("clicks_90d"),
        sum0("pageviews").alias("pageviews_90d"), sum0("sessions").alias("sessions_90d"), sum0("users").alias("users_90d"),
        sum0("engaged_sessions").alias("engaged_sessions_90d"), sum0("sessions_ai").alias("ai_sessions_90d"),
        sum0("scroll_events").alias("scroll_events_90d"),
        distinct_days(F.col("gsc_impressions") > 0, end, days).alias("days_with_impressions"),
        distinct_days(F.col("sessions") > 0, end, days).alias("days_with_sessions"),
        *[sum0_when(column, when).alias(f"{name}_{window}_30d")
          for window, when in (("last", last), ("prev", prev))
          for column, name in (("gsc_impressions", "impressions"), ("gsc_clicks", "clicks"), ("sessions", "sessions"))],
        F.sum(F.round(F.col("gsc_avg_position") * 10000).cast("long")).alias("_pos_sum"),
        F.count("gsc_avg_position").alias("_pos_n"))
    owners = clients.groupBy("client_hash_id").agg(
        F.max(F.col("gsc_data_start").isNotNull()).alias("_tracked"))
    pages = (content.join(owners, "client_hash_id", "left")
             .join(totals, list(PAGE_KEYS), "left"))
    age = F.datediff(F.lit(end), F.col("content_created_at")).cast("long")
    stale = F.datediff(F.lit(end), F.col("content_updated_at")).cast("long")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in (
        "impressions_90d", "clicks_90d", "pageviews_90d", "sessions_90d", "users_90d", "engaged_sessions_90d",
        "ai_sessions_90d", "scroll_events_90d", "days_with_impressions", "days_with_sessions",
        "impressions_last_30d", "clicks_last_30d", "sessions_last_30d", "impressions_prev_30d", "clicks_prev_30d",
        "sessions_prev_30d")}
    pages = pages.withColumns(z)
    position = mean_position_1dp(F.col("_pos_sum"), F.coalesce(F.col("_pos_n"), F.lit(0)))
    lst, prv = F.col("impressions_last_30d"), F.col("impressions_prev_30d")
    return pages.select(
        F.col("content_hash_id").alias("content_id"), F.col("client_hash_id").alias("client_id"),
        "search_volume", "competition", "cpc", "competition_level", "content_type", "main_intent",
        "word_count", "char_count", "provider_used", "model_used",
        age.alias("content_age_days"), stale.alias("days_since_last_update"),
        "impressions_90d", "clicks_90d", "pageviews_90d", "sessions_90d", "users_90d", "engaged_sessions_90d",
        "ai_sessions_90d", "scroll_events_90d", "days_with_impressions", "days_with_sessions",
        "impressions_last_30d", "clicks_last_30d", "sessions_last_30d", "impressions_prev_30d", "clicks_prev_30d",
        "sessions_prev_30d",
        pct(F.col("clicks_90d"), F.col("impressions_90d")).alias("ctr"),
        pct(F.col("engaged_sessions_90d"), F.col("sessions_90d")).alias("engagement_rate"),
        pct(F.col("scroll_events_90d"), F.col("pageviews_90d")).alias("scroll_rate"),
        pct(F.col("ai_sessions_90d"), F.col("sessions_90d")).alias("ai_traffic_pct"),
        position.alias("avg_position"),
        pct(lst - prv, prv, 1).alias("trend_pct"),
        tiers.age_tier_order(age).alias("age_tier_order"), tiers.age_tier(age).alias("age_tier"),
        tiers.freshness_tier(stale).alias("freshness_tier"),
        tiers.word_count_tier(F.col("word_count")).alias("word_count_tier"),
        tiers.char_count_tier(F.col("char_count")).alias("char_count_tier"),
        tiers.impression_tier(F.col("impressions_90d"), F.col("_tracked")).alias("impression_tier"),
        tiers.position_tier(position).alias("position_tier"),
        trend_direction(lst, prv).alias("trend_direction"))
