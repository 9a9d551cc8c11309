"""How pages fare against each other and over time: competing pages, month history and updates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentscope.functions.numbers import pct
from contentscope.operators.warehouse import PAGE_KEYS, sum0, sum0_when
from contentscope.sources.warehouse import days_before


def competing_pages(queries: DataFrame) -> DataFrame:
    """Search queries for which a client has several pages, with the leading page's share of the impressions."""
    first = F.min(F.struct((-F.col("impressions_90d")).alias("impressions"), "content_hash_id"))
    found = (queries.groupBy("client_hash_id", "query_hash_id")
             .agg(F.count(F.lit(1)).alias("pages"), F.sum("impressions_90d").alias("impressions"), first.alias("first"))
             .where("pages > 1"))
    leading = -F.col("first.impressions")
    return found.select("client_hash_id", "query_hash_id", "pages", "impressions",
                        F.col("first.content_hash_id").alias("leading_content_hash_id"),
                        F.try_divide(leading, F.col("impressions")).alias("leading_share"),
                        (F.col("impressions") - leading).alias("split_impressions"))


def _in_month(month: dt.date) -> Column:
    following = (month + dt.timedelta(days=31)).replace(day=1)
    return (F.col("report_date") >= F.lit(month)) & (F.col("report_date") < F.lit(following))


def page_month_history(daily: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Each page's traffic per month, with its impressions one and twelve months earlier (null without rows then).

    With ``months`` (as ``YYYY-MM``) only these are returned, and only they and
    the months they are compared with are read.
    """
    if months is not None:
        chosen = [dt.date.fromisoformat(f"{month}-01") for month in months]
        compared = {m for month in chosen for m in (
            month, days_before(month, 1).replace(day=1), month.replace(year=month.year - 1))}
        daily = daily.where(reduce(or_, map(_in_month, sorted(compared)), F.lit(False)))
    # Days are bits of one number, so they are combined before the shuffle.
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("report_date"))
    totals = (daily.groupBy(*PAGE_KEYS, F.trunc("report_date", "month").alias("first_day"))
              .agg(sum0("gsc_impressions").alias("impressions"), sum0("gsc_clicks").alias("clicks"),
                   F.sum("sessions").alias("sessions"),
                   F.coalesce(F.bit_count(F.bit_or(F.when(F.col("gsc_impressions") > 0, day))), F.lit(0)).cast("long")
                   .alias("active_days")))
    by_month = Window.partitionBy(*PAGE_KEYS).orderBy(F.year("first_day") * 12 + F.month("first_day"))
    history = totals.withColumns({
        name: F.max("impressions").over(by_month.rangeBetween(-ago, -ago))
        for name, ago in (("impressions_prev_month", 1), ("impressions_year_ago", 12))})
    if months is not None:
        history = history.where(F.col("first_day").isin(chosen))
    return history.select(*PAGE_KEYS, F.date_format("first_day", "yyyy-MM").alias("month"), "impressions", "clicks",
                          "sessions", "active_days", "impressions_prev_month", "impressions_year_ago")


def update_followup(content: DataFrame, clients: DataFrame, daily: DataFrame, start: dt.date, end: dt.date,
                    days: int = 30) -> DataFrame:
    """Impressions of each updated page ``days`` days before and after, beside those of its client's other pages.

    ``start`` and ``end`` are the first and last report date. The other pages
    (peers) are those created before the window and not updated within it. A
    daily row counts for the peers of every update date within ``days`` of it:
    a range of dates, cut where the row's own page was being updated. Each
    range adds its impressions on its first day and takes them off after its
    last one, so running sums over a client's calendar give all peers' totals
    without pairing pages.
    """
    dates = content.select("content_hash_id", "client_hash_id", "content_created_at",
                           F.col("content_updated_at").alias("updated_at"))
    rows = (daily.select("content_hash_id", "report_date", F.col("gsc_impressions").alias("n"))
            .join(dates, "content_hash_id"))
    day, updated = F.col("report_date"), F.col("updated_at")
    gap = F.datediff(updated, day)
    own = rows.where(F.abs(gap) <= days).groupBy("content_hash_id").agg(
        sum0_when("n", gap > 0).alias("impressions_before"), sum0_when("n", gap < 0).alias("impressions_after"))

    none = F.lit(0).cast("long")

    def steps(first: Column, last: Column, after: bool) -> list[Column]:
        """Where a range of update dates begins and ends, without those around the page's own update."""
        first = F.greatest(first, F.date_add("content_created_at", days + 1))
        cut_first = F.greatest(first, F.date_sub(updated, days))
        cut_last = F.least(last, F.date_add(updated, days))
        cut = updated.isNotNull() & (cut_first <= cut_last)
        moves = ((first <= last, first, F.col("n")), (first <= last, F.date_add(last, 1), -F.col("n")),
                 (cut, cut_first, -F.col("n")), (cut, F.date_add(cut_last, 1), F.col("n")))
        return [F.when(here, F.struct(at.alias("day"), (none if after else n).alias("before"),
                                      (n if after else none).alias("after"))) for here, at, n in moves]

    changes = rows.select("client_hash_id", F.inline(F.array_compact(F.array(
        *steps(F.date_add(day, 1), F.date_add(day, days), False),
        *steps(F.date_sub(day, days), F.date_sub(day, 1), True)))))
    tracked = F.coalesce(F.date_sub(updated, days) >= F.col("gsc_data_start"), F.lit(True))
    pages = (dates.where((F.col("content_created_at") < F.date_sub(updated, days))
                         & updated.between(F.lit(start + dt.timedelta(days=days)), F.lit(days_before(end, days))))
             .join(clients.select("client_hash_id", "gsc_data_start"), "client_hash_id", "left").where(tracked))
    asked = pages.select("client_hash_id", F.col("updated_at").alias("day"), none.alias("before"), none.alias("after"))
    by_day = changes.unionByName(asked).groupBy("client_hash_id", "day").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    calendar = Window.partitionBy("client_hash_id").orderBy("day")  # one row a day
    peers = by_day.select("client_hash_id", F.col("day").alias("updated_at"),
                          F.sum("before").over(calendar).alias("peers_before"),
                          F.sum("after").over(calendar).alias("peers_after"))
    change = {f"{name}change_pct": pct(F.col(after) - F.col(before), F.col(before), None) for name, before, after in (
        ("", "impressions_before", "impressions_after"), ("peers_", "peers_before", "peers_after"))}
    return (pages.join(own, "content_hash_id", "left").join(peers, ["client_hash_id", "updated_at"])
            .fillna(0, ["impressions_before", "impressions_after"]).withColumns(change)
            .select("content_hash_id", "client_hash_id", "updated_at", "impressions_before", "impressions_after",
                    "peers_before", "peers_after", "change_pct", "peers_change_pct",
                    (F.col("change_pct") - F.col("peers_change_pct")).alias("excess_change_pct")))
