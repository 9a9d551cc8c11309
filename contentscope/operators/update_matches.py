"""Updated pages beside the most similar pages that were not updated.

A page's traffic in the two months before the update is a point. The nearest
other point is searched for in cells around it, first in small ones, which hold
few pages even if a client has millions. Only pages for which a small cell can't
settle the matter are looked up in larger ones.
"""

from __future__ import annotations

import datetime as dt
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentscope.session import new_work_path
from contentscope.sources.sinks import store_and_reload

#: Widths of the cells, as logarithms. The last is wider than the factor by which matched pages may differ.
CELL_WIDTHS = (log(1.6) / 64, log(1.6) / 8, log(1.6))
GROUP = ("client_hash_id", "content_type", "m")


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def page_months(daily: DataFrame, content: DataFrame) -> DataFrame:
    """For each page and month ``m``: impressions two months (``x1``) and one month (``x2``) earlier and one later (``after``).

    Months are numbered through. Months without rows count as 0. Only pages
    created before month ``m - 2`` are returned.
    """
    totals = (daily.groupBy("content_hash_id", _month(F.col("report_date")).alias("t"))
              .agg(F.sum("gsc_impressions").alias("n")))
    none = F.lit(0).cast("long")

    def role(shift: int, place: int) -> Column:
        values = [F.col("n") if i == place else none for i in range(3)]
        return F.struct((F.col("t") + shift).alias("m"), *[v.alias(c) for v, c in zip(values, ("x1", "x2", "after"))])

    months = (totals.select("content_hash_id", F.inline(F.array(role(2, 0), role(1, 1), role(-1, 2))))
              .groupBy("content_hash_id", "m").agg(*[F.sum(c).alias(c) for c in ("x1", "x2", "after")]))
    pages = content.select("content_hash_id", "client_hash_id", "content_type", _month(F.col("content_created_at")).alias("created"),
                           _month(F.col("content_updated_at")).alias("updated"))
    return months.join(pages, "content_hash_id").where("created < m - 2").drop("created")


def _cell(value: Column, width: float) -> Column:
    return F.when(value > 0, F.floor(F.ln(value) / width)).otherwise(-10)


def _nearest(asked: DataFrame, points: DataFrame, width: float) -> DataFrame:
    """``asked`` with its nearest ``match`` in the cells around it, and whether that is ``settled`` for good."""
    def around(value: Column) -> Column:
        cell = _cell(value, width)
        return F.when(value > 0, F.sequence(cell - 1, cell + 1)).otherwise(F.array(cell))

    cells = (asked.withColumn("c1", F.explode(around(F.col("x1")))).withColumn("c2", F.explode(around(F.col("x2"))))
             .select(*GROUP, "content_hash_id", "x1", "x2", "c1", "c2"))
    there = points.select(*GROUP, F.col("x1").alias("y1"), F.col("x2").alias("y2"), "page",
                          _cell(F.col("x1"), width).alias("c1"), _cell(F.col("x2"), width).alias("c2"))

    def similar(x: str, y: str) -> Column:
        return 2 * F.greatest(x, y) <= 3 * F.least(x, y)

    distance = F.abs(F.col("x1") - F.col("y1")) + F.abs(F.col("x2") - F.col("y2"))
    found = (cells.join(there, [*GROUP, "c1", "c2"]).where(similar("x1", "y1") & similar("x2", "y2"))
             .groupBy("content_hash_id").agg(F.min(F.struct(distance.alias("distance"), "page", F.col("y2").alias("before"))).alias("match")))
    # Points outside these cells lie at least this far away.
    reach = 0.999 * (1 - exp(-width)) * F.least(F.when(F.col("x1") > 0, F.col("x1")), F.col("x2"))
    return asked.join(found, "content_hash_id", "left").withColumn(
        "settled", F.coalesce(F.col("match.distance") < reach, F.lit(False)))


def updated_page_matches(content: DataFrame, clients: DataFrame, daily: DataFrame, start: dt.date, end: dt.date,
                         least: int = 100) -> DataFrame:
    """Each page updated in month m beside the page most like it in months m-2 and m-1, and both in m+1.

    ``start`` and ``end`` are the first and last report date; updates whose months
    they don't cover are left out, as are pages with fewer than ``least``
    impressions in m-1. A match is of the same client and type and wasn't last
    updated from m-2 to m+1. Either month's impressions differ at most by a
    factor of 1.5. Pages without such a match have nulls.
    """
    spark = daily.sparkSession
    months = store_and_reload(spark, page_months(daily, content), new_work_path(spark, "page_months"))
    first_day = F.make_date(F.floor((F.col("m") - 3) / 12).cast("int"), (F.pmod(F.col("m") - 3, F.lit(12)) + 1).cast("int"), F.lit(1))
    last_month = end.year * 12 + end.month - (0 if (end + dt.timedelta(days=1)).day == 1 else 1)
    asked = (months.where((F.col("updated") == F.col("m")) & (F.col("x2") >= least) & (F.col("m") + 1 <= last_month))
             .withColumn("first_day", first_day).where(F.col("first_day") >= F.lit(start))
             .join(clients.select("client_hash_id", "gsc_data_start"), "client_hash_id", "left")
             .where("gsc_data_start is null or gsc_data_start <= first_day")
             .select(*GROUP, "content_hash_id", "x1", "x2", "after"))
    others = months.where(F.coalesce(~F.col("updated").between(F.col("m") - 2, F.col("m") + 1), F.lit(True))
                          & (3 * F.col("x2") >= 2 * least))
    # Of pages with equal traffic only the first can be a match.
    points = others.groupBy(*GROUP, "x1", "x2").agg(F.min("content_hash_id").alias("page"))
    points = store_and_reload(spark, points, new_work_path(spark, "match_points"))
    done = []
    for width in CELL_WIDTHS:
        found = store_and_reload(spark, _nearest(asked, points, width), new_work_path(spark, "page_matches"))
        last = width == CELL_WIDTHS[-1]
        done.append(found if last else found.where("settled"))
        asked = found.where("not settled").drop("match", "settled")
    matched = done[0]
    for more in done[1:]:
        matched = matched.unionByName(more)
    later = months.select(F.col("content_hash_id").alias("page"), "m", F.col("after").alias("match_after"))
    matched = matched.withColumn("page", F.col("match.page")).join(later, ["page", "m"], "left")
    month = F.format_string("%04d-%02d", F.floor((F.col("m") - 1) / 12), F.pmod(F.col("m") - 1, F.lit(12)) + 1)
    return matched.select(
        "content_hash_id", "client_hash_id", month.alias("update_month"), F.col("x2").alias("before"), "after",
        F.col("page").alias("match_content_hash_id"), F.col("match.before").alias("match_before"), "match_after",
        (100 * (F.col("after") / F.col("x2") - F.col("match_after") / F.col("match.before"))).alias("excess_change_pct"))
