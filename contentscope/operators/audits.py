"""Data checks on the warehouse and the snapshot export.

Each check is a keyed aggregation that reports only the rows that need a
look (repeated keys, overlapping ids) or a small summary per column, scope or
state. Per-column checks aggregate every column in one pass over the table and
unpivot the single summary row (or one row per month), instead of scanning the
table once per column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentscope.functions.numbers import parse_decimal, safe_ratio
from contentscope.operators.ordering import grouped_quantiles
from contentscope.operators.warehouse import ANALYTICS_METRICS, trailing

DAILY_KEY = ("report_date", "client_hash_id", "content_hash_id")

#: Daily metrics whose density is reported.
DENSITY_METRICS = ("gsc_impressions", "gsc_clicks") + ANALYTICS_METRICS

#: Numeric daily columns that are profiled.
PROFILED_COLUMNS = ("gsc_impressions", "gsc_clicks", "gsc_avg_position") + ANALYTICS_METRICS

#: Snapshot fields whose presence is flagged before zero-filling.
PRESENCE_COLUMNS = ("search_volume", "competition", "cpc", "word_count", "char_count",
                    "days_since_last_update", "avg_position", "trend_pct")


def _stack(pairs: Sequence[tuple[str, Column]], name: str = "column_name", value: str = "value") -> Column:
    """An array of (name, value) structs, to explode one wide row into long rows."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias(name), c.alias(value)) for n, c in pairs]))


def grain_violations(daily: DataFrame, key: Sequence[str] = DAILY_KEY) -> DataFrame:
    """Keys stored more than once: their row count and the number of distinct full rows.

    Only the keys are counted over the whole table; full rows are compared for
    the few keys that repeat.
    """
    repeated = daily.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).count().where("count > 1")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
    versions = daily.join(repeated, same, "left_semi").groupBy(*daily.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy(*key).agg(F.sum("_copies").cast("long").alias("rows"),
                                      F.count(F.lit(1)).cast("long").alias("versions"))


def missingness(daily: DataFrame, scope_col: str = "month", all_scope: str = "ALL") -> DataFrame:
    """Null count and rate of every column, per value of ``scope_col`` and for the whole table.

    One aggregation per scope value; the whole-table row is the sum of those
    partial counts, so the fact table is scanned once.
    """
    cols = daily.columns
    per_scope = daily.groupBy(F.col(scope_col).cast("string").alias("scope")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)]).persist()
    overall = per_scope.agg(F.lit(all_scope).alias("scope"), F.sum("rows").alias("rows"),
                            *[F.sum(f"_null_{i}").alias(f"_null_{i}") for i in range(len(cols))])
    both = per_scope.unionByName(overall)
    long = both.select("scope", "rows", _stack([(c, F.col(f"_null_{i}")) for i, c in enumerate(cols)],
                                               value="null_rows").alias("s"))
    return long.select(F.col("s.column_name").alias("column_name"), "scope", F.col("rows").cast("long"),
                       F.col("s.null_rows").cast("long").alias("null_rows"),
                       safe_ratio(F.col("s.null_rows"), F.col("rows")).alias("null_rate"))


def client_date_coverage(daily: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client of the fact: rows, pages, date range and rows dated before its tracking start."""
    starts = clients.groupBy("client_hash_id").agg(F.min("gsc_data_start").alias("gsc_data_start"))
    rows = daily.select("client_hash_id", "content_hash_id", "report_date").join(starts, "client_hash_id", "left")
    return (rows.groupBy("client_hash_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("content_hash_id").alias("pages"),
                 F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
                 F.max("gsc_data_start").alias("gsc_data_start"),
                 F.count_if(F.col("report_date") < F.col("gsc_data_start")).alias("rows_before_start"))
            .select("client_hash_id", F.col("rows").cast("long"), F.col("pages").cast("long"), "first_date",
                    "last_date", "gsc_data_start", F.col("rows_before_start").cast("long")))


def metric_density(daily: DataFrame, metrics: Sequence[str] = DENSITY_METRICS) -> DataFrame:
    """Per metric: all rows, rows with a value above 0, and their share."""
    wide = daily.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(m) > 0).alias(f"_pos_{i}") for i, m in enumerate(metrics)])
    long = wide.select("rows", _stack([(m, F.col(f"_pos_{i}")) for i, m in enumerate(metrics)],
                                      "metric", "positive_rows").alias("s"))
    return long.select(F.col("s.metric").alias("metric"), F.col("rows").cast("long"),
                       F.col("s.positive_rows").cast("long").alias("positive_rows"),
                       safe_ratio(F.col("s.positive_rows"), F.col("rows")).alias("share"))


def reconcile_queries(queries: DataFrame, daily: DataFrame, end: dt.date, days: int = 90) -> DataFrame:
    """Query-table page totals against their own shares and against the daily fact's window sums."""
    q = (queries.groupBy("content_hash_id")
         .agg(F.max("content_total_impressions_90d").alias("total"), F.sum("impressions_90d").alias("kept"),
              F.max("rare_impressions_share").alias("_rare"), F.max("anonymized_impressions_share").alias("_anon")))
    q = q.select("content_hash_id", F.col("total").cast("long"), F.col("kept").cast("long"),
                 F.when(F.col("total") != 0, F.col("kept").cast("double") / F.col("total").cast("double")
                        + F.col("_rare") + F.col("_anon") - F.lit(1.0)).alias("share_gap"))
    d = (trailing(daily, end, days).groupBy("content_hash_id")
         .agg(F.sum("gsc_impressions").cast("long").alias("daily_impressions")))
    joined = q.join(d, "content_hash_id", "full_outer")
    return joined.select("content_hash_id", "total", "kept", "share_gap", "daily_impressions",
                         F.coalesce(F.col("total") == F.col("daily_impressions"), F.lit(False)).alias("matches"))


def distribution_profile(daily: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, extremes, exact p50/p90/p99 and the tail ratio.

    The fact is read once, into how often each column has each value; moments and exact percentiles come from that.
    """
    counts = (daily.select(_stack([(c, F.col(c).cast("double")) for c in columns]).alias("s")).select("s.*")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("times")).persist())
    value, times = F.col("value"), F.col("times")
    moments = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(value.isNotNull(), times)), F.lit(0)).alias("non_null"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.sum(value * times).alias("_sum")).withColumn(
        "mean", F.try_divide(F.col("_sum"), F.col("non_null")))
    spread = (counts.join(moments.select("column_name", "mean"), "column_name").groupBy("column_name")
              .agg(F.sum(times * (value - F.col("mean")) * (value - F.col("mean"))).alias("_squares")))
    moments = moments.join(spread, "column_name").withColumn(
        "stddev", F.sqrt(F.try_divide(F.col("_squares"), F.col("non_null") - 1)))
    qs = grouped_quantiles(counts, "column_name", "value", [0.5, 0.9, 0.99], times="times").select(
        "column_name", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))
    out = moments.join(qs, "column_name")
    return out.select("column_name", F.col("non_null").cast("long"), "mean", "stddev", "min", "p50", "p90", "p99",
                      "max", F.when(F.col("p50") != 0, F.col("p99") / F.col("p50")).alias("tail_ratio"))


def cross_client_keys(content: DataFrame) -> DataFrame:
    """URL and keyword hashes carried by pages of two or more clients."""
    keyed = content.select("client_hash_id", "content_hash_id",
                           F.explode(F.array(F.struct(F.lit("url").alias("key_type"),
                                                      F.col("url_hash_id").alias("key_value")),
                                             F.struct(F.lit("keyword").alias("key_type"),
                                                      F.col("keyword_hash_id").alias("key_value")))).alias("k"))
    keyed = keyed.select("client_hash_id", "content_hash_id", "k.key_type", "k.key_value").where(
        F.col("key_value").isNotNull())
    return (keyed.groupBy("key_type", "key_value")
            .agg(F.count_distinct("client_hash_id").cast("long").alias("clients"),
                 F.count_distinct("content_hash_id").cast("long").alias("pages"))
            .where(F.col("clients") >= 2))


FLAG_STATES = ("true", "false", "null")


def analytics_flag_consistency(daily: DataFrame, metrics: Sequence[str] = ANALYTICS_METRICS) -> DataFrame:
    """Per analytics flag state: rows, rows with a null metric, rows with a non-zero metric."""
    state = F.when(F.col("ga4_data_available").isNull(), "null").when(F.col("ga4_data_available"), "true") \
        .otherwise("false")
    any_null = F.lit(False)
    any_nonzero = F.lit(False)
    for m in metrics:
        any_null = any_null | F.col(m).isNull()
        any_nonzero = any_nonzero | F.coalesce(F.col(m) != 0, F.lit(False))
    counts = daily.groupBy(state.alias("flag_state")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("rows_with_null_metric"),
        F.count_if(any_nonzero).alias("rows_with_nonzero_metric"))
    domain = daily.sparkSession.createDataFrame([(s,) for s in FLAG_STATES], "flag_state string")
    return domain.join(counts, "flag_state", "left").select(
        "flag_state", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("rows", "rows_with_null_metric", "rows_with_nonzero_metric")])


# Snapshot export checks ------------------------------------------------------------------------


def snapshot_grain(snapshot: DataFrame) -> DataFrame:
    """Page ids exported on more than one line, with the first line and the distinct ages seen."""
    return (snapshot.groupBy("content_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.min(F.col("source_row").cast("long")).alias("first_source_row"),
                 F.count_distinct("content_age_days").alias("ages"))
            .where(F.col("lines") > 1)
            .select("content_id", F.col("lines").cast("long"), "first_source_row", F.col("ages").cast("long")))


def presence_flags(snapshot: DataFrame, columns: Sequence[str] = PRESENCE_COLUMNS) -> DataFrame:
    """Per export line: 1 where a numeric field holds a finite number, before any filling."""
    return snapshot.select(F.col("source_row").cast("long"), "content_id",
                           *[parse_decimal(F.col(c).cast("string")).isNotNull().cast("int").alias(f"has_{c}")
                             for c in columns])


def split_overlap(df: DataFrame, split: str, keys: Sequence[str], sides: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Key values found on both sides of a split: ``(key_type, key_value, <side>_pages, ...)``.

    Each key column is unpivoted, counted per side in one aggregation and
    kept when both sides carry it; nulls are ignored.
    """
    a, b = sides
    long = df.select(F.col(split).alias("_side"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("key_type"), F.col(k).cast("string").alias("key_value")) for k in keys])).alias("k"))
    long = long.select("_side", "k.key_type", "k.key_value").where(F.col("key_value").isNotNull())
    counts = long.groupBy("key_type", "key_value").agg(
        F.count_if(F.col("_side") == a).cast("long").alias(f"{a}_pages"),
        F.count_if(F.col("_side") == b).cast("long").alias(f"{b}_pages"))
    return counts.where((F.col(f"{a}_pages") > 0) & (F.col(f"{b}_pages") > 0))
