"""Signal discovery on the page snapshot: correlations, group statistics and contrasts.

Two inputs are used on purpose. Exploratory statistics read the *raw* export
lines (numbers parsed, nothing filled, no dedup), because zero-filling would
change means, medians and correlations. Statistics about the modelling data
read the *prepared* pages. Every statistic is an aggregation; exact medians
and ranks come from the distributed ordering helpers, never from a
single-task window or a driver-side sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentscope.functions.numbers import parse_decimal_sql, pct, safe_ratio
from contentscope.operators.cleaning import NUMERIC_COLUMNS, decline_label, filter_volume
from contentscope.operators.ordering import asc, desc, global_row_number, grouped_quantiles, with_ranks


def raw_lines(snapshot: DataFrame) -> DataFrame:
    """Export lines with numeric text parsed (null unless a finite number); text kept as is."""
    present = [c for c in NUMERIC_COLUMNS if c in snapshot.columns]
    exprs = {c: F.expr(parse_decimal_sql(c)) for c in present}
    exprs["source_row"] = F.expr("CAST(source_row AS BIGINT)")
    return snapshot.withColumns(exprs)


def pearson(x: Column, y: Column) -> Column:
    """Pearson r as an aggregate over rows where both are present; null when either side is constant.

    Written as covariance over the product of deviations so a constant column
    yields null instead of an error under ANSI mode.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def pair_count(x: Column, y: Column) -> Column:
    return F.count_if(x.isNotNull() & y.isNotNull())


def volume_traffic_corr(raw: DataFrame, x: str = "search_volume", y: str = "impressions_90d") -> DataFrame:
    """Pearson r of search volume and impressions over all lines and over lines with impressions."""
    def scope(name: str, cond: Column) -> tuple[Column, Column]:
        xs, ys = F.when(cond, F.col(x)), F.when(cond, F.col(y))
        pairs = pair_count(xs, ys)
        r = F.when(pairs >= 2, pearson(xs, ys))
        return F.struct(F.lit(name).alias("scope"), pairs.cast("long").alias("pairs"), r.alias("pearson_r")), pairs

    rows = [scope("all", F.lit(True))[0], scope("impressions_gt_0", F.col(y) > 0)[0]]
    return raw.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def mean_ctr_by(raw: DataFrame, keys: Sequence[str], min_impressions: int = 100) -> DataFrame:
    """Lines and unweighted mean CTR per group of visible lines (null keys form their own group)."""
    return (filter_volume(raw, min_impressions)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("long").alias("lines"), F.avg("ctr").alias("mean_ctr")))


def ctr_by_position_tier(raw: DataFrame, min_impressions: int = 100) -> DataFrame:
    """Mean CTR per position tier, ranked from the highest: the CTR cliff."""
    g = mean_ctr_by(raw, ["position_tier"], min_impressions)
    # One row per tier value: the category's domain bounds this window.
    w = Window.orderBy(F.col("mean_ctr").desc_nulls_last(), F.col("position_tier").asc_nulls_last())
    return g.select("position_tier", "lines", "mean_ctr", F.row_number().over(w).alias("tier_rank"))


def median_by(raw: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median (linear interpolation) of ``value`` per non-null ``key``, with the value count."""
    q = grouped_quantiles(raw.where(F.col(key).isNotNull()), key, value, [0.5])
    return q.select(key, F.col("n").cast("long").alias("values"), F.col("q0").alias(f"median_{value}"))


def active_decline_contrast(raw: DataFrame, stale: str = "days_since_last_update") -> DataFrame:
    """Share of lines with real traffic, share of those declining, staleness of declining and other pages."""
    active = (F.col("impressions_90d") > 0) & (F.col("clicks_90d") > 0)
    down = F.coalesce(F.lower(F.col("trend_direction")) == "down", F.lit(False))
    s = raw.agg(F.count(F.lit(1)).alias("all_lines"), F.count_if(active).alias("active_lines"),
                F.count_if(active & down).alias("declining_lines"),
                F.avg(F.when(active & down, F.col(stale))).alias("mean_stale_declining"),
                F.avg(F.when(active & ~down, F.col(stale))).alias("mean_stale_other"))
    return s.select(F.col("all_lines").cast("long"), F.col("active_lines").cast("long"),
                    safe_ratio(F.col("active_lines"), F.col("all_lines")).alias("active_share"),
                    F.col("declining_lines").cast("long"),
                    safe_ratio(F.col("declining_lines"), F.col("active_lines")).alias("declining_share"),
                    "mean_stale_declining", "mean_stale_other")


def hand_rule_score(stale_days: int = 180, min_impressions: int = 500) -> Column:
    """Impressions of stale, visible pages, else 0 (a failed or null comparison gives 0)."""
    cond = F.coalesce((F.col("days_since_last_update") >= stale_days)
                      & (F.col("impressions_90d") >= min_impressions), F.lit(False))
    return F.when(cond, F.col("impressions_90d")).otherwise(F.lit(0.0)).cast("double")


def with_hand_rule(raw: DataFrame) -> DataFrame:
    return raw.select("source_row", hand_rule_score().alias("rule_score"),
                      decline_label(F.col("trend_direction")).alias("label"))


# Prepared-page statistics ----------------------------------------------------------------------


def distinct_counts(prepared: DataFrame) -> DataFrame:
    return prepared.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                        F.count_distinct("content_id").cast("long").alias("pages"),
                        F.count_distinct("client_id").cast("long").alias("clients"),
                        F.count_distinct("is_declining_label").cast("long").alias("label_values"))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Rows and share of all rows per value of ``column``."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    total = df.count()
    return counts.select(column, "rows", safe_ratio(F.col("rows"), F.lit(total)).alias("share"))


def value_counts(df: DataFrame, column: str, dimension: str, domain: Sequence[str] | None = None) -> DataFrame:
    """``(dimension, value, rows)`` per value; with a domain, exactly its values, absent ones counted 0."""
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    if domain is not None:
        values = df.sparkSession.createDataFrame([(v,) for v in domain], "value string")
        counts = values.join(counts, "value", "left")
    return counts.select(F.lit(dimension).alias("dimension"), "value",
                         F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def class_weights(prepared: DataFrame, label: str = "is_declining_label") -> DataFrame:
    """Balanced weight n / (2 * class rows) per label value present."""
    counts = prepared.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    n = prepared.count()
    return counts.select(F.col(label).cast("int").alias(label), "rows",
                         (F.lit(float(n)) / (F.lit(2.0) * F.col("rows"))).alias("weight"))


#: Pairs whose rank and log-scale correlations are reported.
ROBUST_PAIRS = (("search_volume", "impressions_90d"), ("avg_position", "ctr"),
                ("word_count", "engagement_rate"), ("days_since_last_update", "clicks_90d"))


def robust_correlation(prepared: DataFrame, pairs: Sequence[tuple[str, str]] = ROBUST_PAIRS) -> DataFrame:
    """Spearman (Pearson of average ranks) and Pearson of ln(1 + x) for each pair.

    Average ranks come from the distributed percentile rank (a rank divided
    by n, which leaves Pearson unchanged); one aggregation then computes every
    pair's statistics.
    """
    cols = sorted({c for p in pairs for c in p})
    df = with_ranks(prepared.select("content_id", *cols), {c: f"_rank_{c}" for c in cols})
    rows = []
    for x, y in pairs:
        rows.append(F.struct(
            F.lit(x).alias("x"), F.lit(y).alias("y"), pair_count(F.col(x), F.col(y)).cast("long").alias("pairs"),
            pearson(F.col(f"_rank_{x}"), F.col(f"_rank_{y}")).alias("spearman"),
            pearson(F.log1p(F.col(x).cast("double")), F.log1p(F.col(y).cast("double"))).alias("pearson_log")))
    return df.agg(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def ctr_gap_queue(prepared: DataFrame, min_impressions: int = 500) -> DataFrame:
    """Visible pages ranked by clicks lost against their position tier's pooled CTR.

    The expected CTR is a ratio of sums per tier (a few rows, broadcast after
    a size check); pages below it are ranked by lost clicks with a distributed
    row number.
    """
    visible = prepared.where((F.col("impressions_90d") >= min_impressions)
                             & ~F.col("position_tier").isin("no_data", "unknown"))
    expected = visible.groupBy("position_tier").agg(
        (F.lit(100.0) * F.sum("clicks_90d").cast("double") / F.sum("impressions_90d").cast("double"))
        .alias("expected_ctr"))
    gaps = (visible.join(expected, "position_tier")
            .withColumn("ctr_gap", F.col("expected_ctr") - F.col("ctr"))
            .withColumn("lost_clicks", F.col("ctr_gap") / F.lit(100.0) * F.col("impressions_90d"))
            .where(F.col("ctr_gap") > 0))
    ranked = global_row_number(gaps, [desc("lost_clicks"), asc("content_id")], "gap_rank")
    return ranked.select("gap_rank", "content_id", "client_id", "position_tier", "impressions_90d", "ctr",
                         "expected_ctr", "ctr_gap", "lost_clicks")


def click_engagement_queue(prepared: DataFrame, min_impressions: int = 500, min_sessions: int = 30) -> DataFrame:
    """Pages that win fewer clicks or engaged sessions than their position tier, with reasons and an action.

    What to expect comes from all pages of the tier with enough traffic to tell.
    An engagement rate of 0 means that it was not measured.
    """
    seen = F.col("impressions_90d") >= min_impressions
    used = (F.col("sessions_90d") >= min_sessions) & (F.col("engagement_rate") > 0)
    placed = prepared.where(~F.col("position_tier").isin("no_data", "unknown"))
    typical = placed.groupBy("position_tier").agg(
        pct(F.sum(F.when(seen, F.col("clicks_90d"))), F.sum(F.when(seen, F.col("impressions_90d"))), None)
        .alias("tier_ctr"),
        pct(F.sum(F.when(used, F.col("engaged_sessions_90d"))), F.sum(F.when(used, F.col("sessions_90d"))), None)
        .alias("tier_engagement"))

    def lost(expected: str, rate: str, volume: str) -> Column:
        return F.greatest((F.col(expected) - F.col(rate)) / F.lit(100.0) * F.col(volume), F.lit(0.0))

    pages = (placed.join(typical, "position_tier")
             .withColumns({"expected_ctr": F.when(seen, F.col("tier_ctr")),
                           "expected_engagement": F.when(used, F.col("tier_engagement"))})
             .withColumns({"lost_clicks": lost("expected_ctr", "ctr", "impressions_90d"),
                           "lost_engaged_sessions": lost("expected_engagement", "engagement_rate", "sessions_90d")})
             .withColumn("_lost", F.col("lost_clicks") + F.col("lost_engaged_sessions")).where("_lost > 0"))
    low_ctr = F.col("lost_clicks") > 0
    strong = (F.col("avg_position") > 0) & (F.col("avg_position") <= 10)
    pages = pages.withColumns({
        "reason_codes": F.concat_ws("|", F.when(low_ctr, "low_ctr"), F.when(strong, "strong_position"),
                                    F.when(F.col("lost_engaged_sessions") > 0, "weak_engagement")),
        "suggested_action": F.when(low_ctr & strong, "rewrite_title_meta").when(low_ctr, "improve_snippet")
        .otherwise("improve_engagement")})
    ranked = global_row_number(pages, [desc("_lost"), asc("content_id")], "opportunity_rank", out_type="long")
    return ranked.select("opportunity_rank", "content_id", "client_id", "position_tier", "impressions_90d", "sessions_90d",
                         "avg_position", "ctr", "expected_ctr", "engagement_rate", "expected_engagement", "lost_clicks",
                         "lost_engaged_sessions", "reason_codes", "suggested_action")


#: Numeric model inputs, in feature-vector order.
MODEL_NUMERICS = ("search_volume", "competition", "cpc", "word_count", "char_count", "log_impressions_90d",
                  "log_clicks_90d", "log_sessions_90d", "log_ai_sessions_90d", "days_with_impressions",
                  "days_with_sessions", "content_age_days", "days_since_last_update", "ctr", "avg_position",
                  "engagement_rate", "scroll_rate", "ai_traffic_pct")

#: Category model inputs, each one-hot encoded over its sorted levels.
MODEL_CATEGORIES = ("competition_level", "content_type", "main_intent", "age_tier", "freshness_tier",
                    "word_count_tier", "impression_tier", "position_tier")



def standardize(df: DataFrame, columns: Sequence[str] = MODEL_NUMERICS, stats_from: DataFrame | None = None,
                prefix: str = "z_") -> DataFrame:
    """(x - mean) / population deviation per column, 0 where the deviation is 0.

    Means and deviations come from ``stats_from`` (default: ``df`` itself) in
    one aggregate row and enter the projection as literals.
    """
    source = stats_from if stats_from is not None else df
    row = source.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        if mean is None or sd is None or sd == 0:
            out[f"{prefix}{c}"] = F.lit(0.0)
        else:
            out[f"{prefix}{c}"] = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(out)


# Signal verdicts -------------------------------------------------------------------------------


@dataclass(frozen=True)
class Claim:
    """A claimed signal: along ``order`` of ``bucket``, the ``stat`` of ``metric`` moves in ``direction``."""

    name: str
    bucket: str
    order: tuple[str, ...]
    metric: str
    stat: str = "median"
    direction: int = 1
    min_impressions: int = 0


#: Claims tested by default, each in the form 'as the bucket goes up, the metric goes up (or down)'.
DEFAULT_CLAIMS = (
    Claim("longer_pages_get_more_impressions", "word_count_tier", ("<1000", "1000-2000", "2000-3500", "3500+"),
          "impressions_90d", "median", 1),
    Claim("stale_pages_decline_more", "freshness_tier", ("0-30", "31-90", "91-180", "181+"),
          "is_declining_label", "mean", 1),
    Claim("better_position_gets_higher_ctr", "position_tier", ("top_3", "page_1", "striking", "page_3_5", "deep"),
          "ctr", "median", -1),
    Claim("older_pages_get_more_impressions", "age_tier", ("91-180", "181-365", "365+"), "impressions_90d",
          "median", 1),
)


def bucket_table(df: DataFrame, claims: Sequence[Claim]) -> DataFrame:
    """Rows, mean and exact median of each claim's metric per bucket (one long pass for every claim)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c.name).alias("claim"), F.col(c.bucket).cast("string").alias("bucket"),
                 F.col(c.metric).cast("double").alias("value")) for c in claims])).alias("x")).select("x.*")
    keyed = long.withColumn("_key", F.concat_ws("\u0001", "claim", "bucket"))
    stats = keyed.groupBy("_key", "claim", "bucket").agg(F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean"))
    medians = grouped_quantiles(keyed, "_key", "value", [0.5]).select("_key", F.col("q0").alias("median"))
    return stats.join(medians, "_key", "left").drop("_key")


def verdict(values: Sequence[float], direction: int, flat_tolerance: float) -> str:
    """CONFIRMED when every step moves the claimed way, OPPOSITE when every step moves against it,
    FALSE when every step is flat, MIXED otherwise."""
    signs = []
    for a, b in zip(values, values[1:]):
        scale = max(abs(a), abs(b))
        if scale == 0 or abs(b - a) <= flat_tolerance * scale:
            signs.append(0)
        else:
            signs.append(1 if (b - a) * direction > 0 else -1)
    if all(s == 0 for s in signs):
        return "FALSE"
    if all(s == 1 for s in signs):
        return "CONFIRMED"
    if all(s == -1 for s in signs):
        return "OPPOSITE"
    return "MIXED"


def signal_verdicts(df: DataFrame, claims: Sequence[Claim] = DEFAULT_CLAIMS, min_rows: int = 50,
                    flat_tolerance: float = 0.05) -> DataFrame:
    """Bucket table per claim with counted buckets, effect size and verdict.

    The effect is the change from the first to the last counted value as a share of their sum, from -1 to 1.

    Buckets under ``min_rows`` and those without a place in the claim's order (pages never updated, say) are
    shown but not counted; a claim with fewer
    than two counted buckets gets no verdict ('insufficient data'). Only the
    bucket table (claims x buckets rows) reaches the driver.
    """
    table = {(r["claim"], r["bucket"]): r for r in bucket_table(df, claims).collect()}
    out = []
    for c in claims:
        counted = []
        others = sorted((b for claim, b in table if claim == c.name and b not in c.order), key=str)
        for i, b in enumerate([*c.order, *others]):
            r = table.get((c.name, b))
            rows = int(r["rows"]) if r else 0
            value = (r["median"] if c.stat == "median" else r["mean"]) if r else None
            counts = b in c.order and rows >= min_rows
            if counts and value is not None:
                counted.append(float(value))
            out.append([c.name, c.metric, c.stat, b, i + 1, rows, value, counts])
        if len(counted) >= 2:
            v = verdict(counted, c.direction, flat_tolerance)
            size = abs(counted[-1]) + abs(counted[0])
            effect = (counted[-1] - counted[0]) / size if size else 0.0
            note = f"{len(counted)} counted buckets"
        else:
            v, effect, note = None, None, "insufficient data"
        for row in out:
            if row[0] == c.name and len(row) == 8:
                row += [effect, v, note]
    return df.sparkSession.createDataFrame(
        [tuple(r) for r in out],
        "claim string, metric string, stat string, bucket string, bucket_order int, rows long, value double, "
        "counted boolean, effect_size double, verdict string, note string")


#: Claims looked at within each content type.
CROSS_CUT_CLAIMS = (
    Claim("ctr_falls_with_position", "position_tier", ("top_3", "page_1", "striking", "page_3_5", "deep"), "ctr",
          "median", -1, min_impressions=100),
    Claim("longer_gets_traffic", "word_count_tier", ("<1000", "1000-2000", "2000-3500", "3500+"), "impressions_90d"),
    Claim("older_declines", "age_tier", ("31-90", "91-180", "181-365", "365+"), "is_declining_label", "mean"),
)


def signal_cross_cuts(prepared: DataFrame, claims: Sequence[Claim] = CROSS_CUT_CLAIMS, cut: str = "content_type",
                      min_rows: int = 30) -> DataFrame:
    """Whether each claim holds within every value of ``cut``, with the pages and value of each bucket.

    Buckets of fewer than ``min_rows`` pages are shown but don't count for the
    verdict, which goes by the steps between neighbouring counted buckets.
    """
    cases = F.array_compact(F.array(*[
        F.when(F.col(c.bucket).isin(*c.order) & (F.col("impressions_90d") >= c.min_impressions), F.struct(
            F.lit(c.name).alias("claim"), F.col(c.bucket).alias("bucket"), F.lit(c.direction).alias("direction"),
            F.array_position(F.array(*map(F.lit, c.order)), F.col(c.bucket)).alias("place"),
            F.lit(c.stat).alias("stat"), F.col(c.metric).cast("double").alias("value"))) for c in claims]))
    long = prepared.select(cut, F.inline(cases)).withColumn("_key", F.concat_ws("\u0001", "claim", "place", cut))
    medians = grouped_quantiles(long, "_key", "value", [0.5]).select("_key", F.col("q0").alias("median"))
    buckets = (long.groupBy("_key", cut, "claim", "bucket", "direction", "place", "stat")
               .agg(F.count(F.lit(1)).alias("pages"), F.avg("value").alias("mean")).join(medians, "_key")
               .withColumn("value", F.when(F.col("stat") == "median", F.col("median")).otherwise(F.col("mean"))))
    group = Window.partitionBy("claim", cut)  # one row a bucket
    counted = F.col("pages") >= min_rows
    before = F.last(F.when(counted, F.col("value")), ignorenulls=True).over(
        group.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    step = F.when(counted, F.signum(F.col("value") - before) * F.col("direction"))
    buckets = buckets.withColumn("_step", step)
    rises, falls = (F.max(F.coalesce(c, F.lit(False))).over(group) for c in (F.col("_step") > 0, F.col("_step") < 0))
    verdict = (F.when(F.count_if(counted).over(group) < 2, "INSUFFICIENT DATA").when(rises & falls, "MIXED")
               .when(rises, "CONFIRMED").when(falls, "OPPOSITE").otherwise("FALSE"))
    return buckets.select("claim", cut, "bucket", "pages", "value", verdict.alias("verdict"))
