"""Table-wide ordering without a single-task window.

A window with no ``PARTITION BY`` sends every row to one task. Global ranks,
percentile ranks, exact quantiles and the ranking metrics all need an order
over a whole table, so they share one distributed building block:

1. Let Spark partition the rows into ranges of the whole sort key, tie-breakers
   included, so even a value held by a third of the rows spreads over many
   partitions.
2. Store the rows with the number of their partition, the bucket. A lost task
   then reads the same buckets again, whatever Spark sampled for the ranges.
3. Run the window inside each bucket and add the totals of all earlier
   buckets, taken from a ``K``-row table that is broadcast (its size is bounded
   by ``K``, not by the data).

The result is exact; the ranges only affect balance. Small inputs use a single
bucket and aren't stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentscope.session import new_work_path


BUCKET = "_order_bucket"


@dataclass(frozen=True)
class OrderKey:
    """One sort column and its direction. Sort columns must be non-null."""

    column: str
    descending: bool = False

    def sort_expr(self) -> Column:
        return F.col(self.column).desc() if self.descending else F.col(self.column).asc()


def asc(column: str) -> OrderKey:
    return OrderKey(column, False)


def desc(column: str) -> OrderKey:
    return OrderKey(column, True)


@dataclass(frozen=True)
class Bucketing:
    """How finely to split an ordered table."""

    rows_per_bucket: int = 2_000_000

    def buckets_for(self, n: int) -> int:
        return max(1, math.ceil(n / self.rows_per_bucket))


DEFAULT_BUCKETING = Bucketing()


def tag_buckets(df: DataFrame, keys: Sequence[OrderKey], bucketing: Bucketing = DEFAULT_BUCKETING,
                n: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_order_bucket`` (contiguous, ordered key ranges); return the bucket count."""
    n = df.count() if n is None else n
    buckets = bucketing.buckets_for(n)
    if buckets == 1:
        return df.withColumn(BUCKET, F.lit(0)), 1
    path = new_work_path(df.sparkSession, "ordered-input")
    (df.repartitionByRange(buckets, *[k.sort_expr() for k in keys]).withColumn(BUCKET, F.spark_partition_id())
     .write.parquet(path))
    return df.sparkSession.read.parquet(path), buckets


def _bucket_offsets(tagged: DataFrame, value_cols: Sequence[str] | None) -> DataFrame:
    """Per bucket, the totals of all earlier buckets (a table of K rows)."""
    if value_cols is None:
        sums = tagged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
        cols = ["_n"]
    else:
        sums = tagged.groupBy(BUCKET).agg(*[F.sum(c).alias(f"_s_{c}") for c in value_cols])
        cols = [f"_s_{c}" for c in value_cols]
    # One row per bucket, that is one for each two million input rows, so this window stays small.
    w = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(BUCKET, *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_off{c}") for c in cols])


def global_row_number(df: DataFrame, order: Sequence[OrderKey], out: str = "row_number",
                      bucketing: Bucketing = DEFAULT_BUCKETING, n: int | None = None,
                      out_type: str = "int") -> DataFrame:
    """Gap-free 1..n over the whole table in ``order`` (which should be total).

    ``n``, when given, is the row count or an upper bound of it; it saves the
    counting job that sizes the buckets.
    """
    tagged, buckets = tag_buckets(df, order, bucketing, n)
    w = Window.partitionBy(BUCKET).orderBy(*[k.sort_expr() for k in order])
    ranked = tagged.withColumn(out, F.row_number().over(w).cast(out_type))
    if buckets == 1:
        return ranked.drop(BUCKET)
    offsets = F.broadcast(_bucket_offsets(tagged, None))
    return (ranked.join(offsets, BUCKET)
            .withColumn(out, (F.col(out) + F.col("_off_n")).cast(out_type))
            .drop(BUCKET, "_off_n"))


def grouped_row_number(df: DataFrame, group: str, order: Sequence[OrderKey], out: str = "row_number",
                       bucketing: Bucketing = DEFAULT_BUCKETING, n: int | None = None) -> DataFrame:
    """1..n within each value of ``group`` (non-null) in ``order``, without a window per group.

    One distributed row number over ``(group, order)``, minus each group's
    start taken from a table with one row per group, so a group holding most
    rows is still spread over many tasks.
    """
    ranked = global_row_number(df, [asc(group)] + list(order), "_grn", bucketing, n, "long")
    starts = ranked.groupBy(group).agg(F.min("_grn").alias("_grn_start"))
    return (ranked.join(starts, group)
            .withColumn(out, (F.col("_grn") - F.col("_grn_start") + 1).cast("int"))
            .drop("_grn", "_grn_start"))


def running_total(df: DataFrame, order: Sequence[OrderKey], value_cols: Sequence[str],
                  prefix: str = "cum_", bucketing: Bucketing = DEFAULT_BUCKETING, n: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in a total ``order``, as ``cum_<col>``.

    ``n`` is an optional row count or upper bound that saves the sizing job.
    """
    tagged, buckets = tag_buckets(df, order, bucketing, n)
    w = (Window.partitionBy(BUCKET).orderBy(*[k.sort_expr() for k in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = tagged.select("*", *[F.sum(c).over(w).alias(f"{prefix}{c}") for c in value_cols])
    if buckets == 1:
        return out.drop(BUCKET)
    offsets = F.broadcast(_bucket_offsets(tagged, value_cols))
    out = out.join(offsets, BUCKET)
    for c in value_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"{prefix}{c}") + F.col(f"_off_s_{c}")).drop(f"_off_s_{c}")
    return out.drop(BUCKET)


def value_ranks(df: DataFrame, columns: Sequence[str], bucketing: Bucketing = DEFAULT_BUCKETING,
                n: int | None = None) -> DataFrame:
    """Average 1-based rank of every distinct value of each column: ``(column_name, value, avg_rank)``.

    The columns are unpivoted into one long table and reduced to a count per
    distinct ``(column, value)``; one distributed running count over that
    table ranks every column at once (ties share their mean rank). Null
    values are skipped.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_vr")).select("_vr.column_name", "_vr.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_vr_count"))
    bound = None if n is None else n * len(columns)
    cum = running_total(counts, [asc("column_name"), asc("value")], ["_vr_count"], bucketing=bucketing, n=bound)
    starts = cum.groupBy("column_name").agg(F.min(F.col("cum__vr_count") - F.col("_vr_count")).alias("_vr_start"))
    return (cum.join(F.broadcast(starts), "column_name")
            .select("column_name", "value",
                    (F.col("cum__vr_count") - F.col("_vr_start")
                     - (F.col("_vr_count") - F.lit(1)) / F.lit(2.0)).alias("avg_rank")))


def with_ranks(df: DataFrame, columns: dict[str, str], scale_by_rows: bool = False,
               null_as_zero: bool = False, bucketing: Bucketing = DEFAULT_BUCKETING,
               n: int | None = None) -> DataFrame:
    """Add, for each ``source -> out`` pair, the average rank of the row's value.

    With ``scale_by_rows`` the rank is divided by the row count (a percentile
    rank); with ``null_as_zero`` nulls rank as 0. Each column's distinct-value
    rank table is joined back by value, broadcast when its size is checked.
    ``n`` is the row count of ``df`` when the caller already has it.
    """
    value = {c: (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if null_as_zero else F.col(c).cast("double"))
             for c in columns}
    keyed = df.withColumns({f"_rk_{i}": value[c] for i, c in enumerate(columns)})
    rows = df.count() if n is None else n
    ranks = value_ranks(keyed, [f"_rk_{i}" for i in range(len(columns))], bucketing, rows).persist()
    scale = float(max(rows, 1)) if scale_by_rows else 1.0
    out = keyed
    for i, (c, name) in enumerate(columns.items()):
        table = ranks.where(F.col("column_name") == f"_rk_{i}").select(
            F.col("value").alias(f"_rk_{i}"), (F.col("avg_rank") / F.lit(scale)).alias(name))
        out = out.join(table, f"_rk_{i}", "left")
    return out.drop(*[f"_rk_{i}" for i in range(len(columns))])


def percentile_rank(df: DataFrame, column: str, out: str,
                    bucketing: Bucketing = DEFAULT_BUCKETING) -> DataFrame:
    """Average-tie percentile rank: (rows below + (rows equal + 1) / 2) / n; null counts as 0."""
    return with_ranks(df, {column: out}, scale_by_rows=True, null_as_zero=True, bucketing=bucketing)


def exact_quantiles(df: DataFrame, column: str, quantiles: Sequence[float],
                    bucketing: Bucketing = DEFAULT_BUCKETING) -> list[float | None]:
    """Linearly interpolated quantiles, exact (as pandas ``quantile``), nulls skipped.

    Ranks the distinct values by a distributed running count and fetches only
    the values at the needed positions, never buffering the column in one task.
    """
    values = df.select(F.col(column).cast("double").alias("_q_value")).where(F.col("_q_value").isNotNull())
    counts = values.groupBy("_q_value").agg(F.count(F.lit(1)).alias("_q_count")).persist()
    # Non-null values (not the table's rows) set the quantile positions.
    n = counts.agg(F.sum("_q_count")).first()[0] or 0
    if n == 0:
        counts.unpersist()
        return [None for _ in quantiles]
    cum = running_total(counts, [asc("_q_value")], ["_q_count"], bucketing=bucketing, n=n)
    positions: dict[int, float | None] = {}
    for q in quantiles:
        h = (n - 1) * q
        positions[math.floor(h)] = None
        positions[math.ceil(h)] = None
    # Each row covers 0-based positions [cum - count, cum); fetch the few rows that hold them.
    wanted = None
    for p in positions:
        hit = (F.col("cum__q_count") - F.col("_q_count") <= F.lit(p)) & (F.lit(p) < F.col("cum__q_count"))
        wanted = hit if wanted is None else (wanted | hit)
    rows = cum.where(wanted).select("_q_value", "_q_count", "cum__q_count").collect()
    counts.unpersist()
    for p in positions:
        for r in rows:
            if r["cum__q_count"] - r["_q_count"] <= p < r["cum__q_count"]:
                positions[p] = r["_q_value"]
    result: list[float | None] = []
    for q in quantiles:
        h = (n - 1) * q
        lo, hi = positions[math.floor(h)], positions[math.ceil(h)]
        result.append(lo + (h - math.floor(h)) * (hi - lo))
    return result


def top_k(df: DataFrame, order: Sequence[OrderKey], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; each task keeps only its own best ``k``."""
    return df.orderBy(*[key.sort_expr() for key in order]).limit(k)


def grouped_quantiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float],
                      bucketing: Bucketing = DEFAULT_BUCKETING, times: str | None = None) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per ``group`` (nulls skipped).

    Returns ``group``, ``n`` (non-null values) and one ``q<i>`` column per
    requested quantile, in order. The input is read once into a count per
    distinct ``(group, value)`` (cached; partial aggregation runs before the
    shuffle), then one distributed running count over that table and a
    broadcast lookup of the two values around each wanted position give the
    quantiles. A group holding a third of all rows costs no more than any other
    group and no task buffers a group's values. A null group is a group of
    its own; groups whose values are all null get ``n = 0`` and null quantiles.
    ``times`` names a column that says how often a row's value occurs (default: once).
    """
    v = "_gq_value"
    # Non-null surrogate keys for the group: a null flag and the value with nulls filled.
    gtype = dict(df.dtypes)[group]
    filler = F.lit("") if gtype == "string" else F.lit(0).cast(gtype)
    keys = ["_gq_gnull", "_gq_gkey"]
    base = df.select(F.col(group).isNull().cast("int").alias("_gq_gnull"),
                     F.coalesce(F.col(group), filler).alias("_gq_gkey"),
                     F.col(group).alias("_gq_group"), F.col(value).cast("double").alias(v),
                     (F.col(times) if times else F.lit(1)).cast("long").alias("_gq_times"))
    counts = base.groupBy(*keys, v).agg(F.sum("_gq_times").alias("_gq_count"),
                                        F.first("_gq_group").alias("_gq_group")).persist()
    m = counts.count()
    present = counts.where(F.col(v).isNotNull()).select(*keys, v, "_gq_count")
    cum = running_total(present, [asc("_gq_gnull"), asc("_gq_gkey"), asc(v)], ["_gq_count"], bucketing=bucketing,
                        n=m)
    groups = cum.groupBy(*keys).agg(F.min(F.col("cum__gq_count") - F.col("_gq_count")).alias("_gq_start"),
                                    F.sum("_gq_count").alias("_gq_n"))
    # Per group, the interpolation point h = (n - 1) q of each quantile and the two positions around it.
    positions = groups.select(*keys, "_gq_start", *[
        c for i, q in enumerate(quantiles) for c in (
            ((F.col("_gq_n") - 1).cast("double") * F.lit(float(q))).alias(f"_gq_h{i}"),
            F.floor((F.col("_gq_n") - 1).cast("double") * F.lit(float(q))).cast("long").alias(f"_gq_lo{i}"),
            F.ceil((F.col("_gq_n") - 1).cast("double") * F.lit(float(q))).cast("long").alias(f"_gq_hi{i}"))])
    local = (cum.join(positions, keys)
             .withColumns({"_gq_from": F.col("cum__gq_count") - F.col("_gq_count") - F.col("_gq_start"),
                           "_gq_to": F.col("cum__gq_count") - F.col("_gq_start")}))

    def value_at(pos: str) -> Column:
        # Each row covers positions [from, to) of its group; exactly one row holds ``pos``.
        return F.max(F.when((F.col("_gq_from") <= F.col(pos)) & (F.col(pos) < F.col("_gq_to")), F.col(v)))

    picked = local.groupBy(*keys).agg(*[
        c for i in range(len(quantiles)) for c in (
            F.first(f"_gq_h{i}").alias(f"_gq_h{i}"), F.first(f"_gq_lo{i}").alias(f"_gq_lo{i}"),
            value_at(f"_gq_lo{i}").alias(f"_gq_vlo{i}"), value_at(f"_gq_hi{i}").alias(f"_gq_vhi{i}"))])
    per_group = picked.select(*keys, *[
        (F.col(f"_gq_vlo{i}") + (F.col(f"_gq_h{i}") - F.col(f"_gq_lo{i}"))
         * (F.col(f"_gq_vhi{i}") - F.col(f"_gq_vlo{i}"))).alias(f"q{i}") for i in range(len(quantiles))])
    all_groups = counts.groupBy(*keys).agg(
        F.first("_gq_group").alias("_gq_group"),
        F.coalesce(F.sum(F.when(F.col(v).isNotNull(), F.col("_gq_count"))), F.lit(0)).alias("n"))
    out = all_groups.join(per_group, keys, "left")
    return out.select(F.col("_gq_group").alias(group), "n", *[f"q{i}" for i in range(len(quantiles))])
