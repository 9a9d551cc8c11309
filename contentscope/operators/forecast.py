"""Forecasts of each page's search impressions, judged on past dates.

A forecast continues a weighted mean of the page's recent weeks, moved by the
growth of all pages together. How fast weeks lose weight and how far the growth
is trusted is chosen anew for each date, by what would have been the best choice
on the dates before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentscope.operators.warehouse import PAGE_KEYS
from contentscope.session import new_work_path
from contentscope.sources.sinks import store_and_reload
from contentscope.sources.warehouse import days_before

#: Weeks that a forecast covers, and weeks that it draws on.
AHEAD, BACK = 4, 8
#: Weight of a week relative to the one after it, and the power to which the common growth is raised.
CHOICES = tuple((decay, power) for decay in (0.3, 0.5, 0.7, 0.85, 1.0) for power in (0.0, 0.5, 1.0))


def weekly_origins(clean: DataFrame, end: dt.date, origins: int, least: int) -> DataFrame:
    """One row per page and origin (``ago`` = 0 for ``end``, then every four weeks back) with enough history.

    ``weeks`` are the impressions of the eight weeks up to the origin, latest first;
    ``actual`` is the sum over the four weeks after it.
    """
    n_weeks = AHEAD * (origins - 1) + BACK
    week = F.floor(F.datediff(F.lit(end), F.col("report_date")) / 7)
    # Rows are dealt out by page before anything is summed. Facts come by date, so a part of them holds most pages for
    # a few days: summing there would keep all weeks of all pages in memory and shrink little.
    days = clean.select(*PAGE_KEYS, week.alias("week"), "report_date", "gsc_impressions").repartition(*PAGE_KEYS)
    by_week = days.groupBy(*PAGE_KEYS, "week").agg(F.min("report_date").alias("first"), F.sum("gsc_impressions").alias("n"))
    sums = [F.coalesce(F.sum(F.when(F.col("week") == i, F.col("n"))), F.lit(0)) for i in range(n_weeks)]
    pages = by_week.groupBy(*PAGE_KEYS).agg(F.min("first").alias("first"), F.array(*sums).alias("all_weeks"))

    def total(first: Column, n: int) -> Column:
        return F.aggregate(F.slice("all_weeks", first, n), F.lit(0).cast("long"), lambda a, b: a + b)

    start = F.col("ago") * AHEAD + 1
    rows = pages.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(origins - 1))))
    return (rows.withColumn("origin_date", F.date_sub(F.lit(end), F.col("ago") * 7 * AHEAD))
            .where(F.datediff("origin_date", "first") >= 7 * BACK - 1)
            .select("ago", "origin_date", *PAGE_KEYS, F.slice("all_weeks", start, BACK).alias("weeks"),
                    total(start, AHEAD).alias("last_impressions"), total(start + AHEAD, AHEAD).alias("earlier_impressions"),
                    F.when(F.col("ago") > 0, total(F.greatest(start - AHEAD, F.lit(1)), AHEAD)).alias("actual_impressions"))
            .where(F.col("last_impressions") >= least))


def _forecasts(growth: Column) -> Column:
    """The forecast by each choice, the naive one (the last four weeks again) first."""
    def level(decay: float) -> Column:
        weights = [decay ** i for i in range(BACK)]
        return sum(F.get("weeks", i) * w for i, w in enumerate(weights)) * (AHEAD / sum(weights))

    moved = [level(decay) * F.pow(growth, F.lit(power)) for decay, power in CHOICES]
    return F.transform(F.array(F.col("last_impressions").cast("double"), *moved), lambda x: F.greatest(x, F.lit(0.0)))


def demand_forecast(clean: DataFrame, end: dt.date, past: int = 6, least: int = 100, learn_from: int = 3) -> DataFrame:
    """Impressions of each page over the four weeks after ``end`` and after ``past`` earlier dates, four weeks apart.

    ``clean`` has one row per date and page, ``end`` is its latest date. A forecast
    draws on nothing dated after its origin: the choice made for it rests on up to
    ``learn_from`` earlier origins, whose four weeks had passed by then. Without any,
    the last four weeks are repeated. Absolute errors are summed as whole numbers,
    so the order of rows changes nothing.
    """
    spark = clean.sparkSession
    rows = store_and_reload(spark, weekly_origins(clean, end, past + 1 + learn_from, least), new_work_path(spark, "weekly_origins"))
    growth = (F.sum("last_impressions") / F.greatest(F.sum("earlier_impressions"), F.lit(1)))
    common = rows.groupBy("ago").agg(F.least(F.greatest(growth, F.lit(0.5)), F.lit(2.0)).alias("growth"))
    judged = rows.join(common, "ago").withColumn("forecasts", _forecasts(F.col("growth")))

    off = [F.sum(F.round(F.abs(F.get("forecasts", i) - F.col("actual_impressions"))).cast("long")) for i in range(len(CHOICES) + 1)]
    errors = judged.where("ago > 0").groupBy("ago").agg(F.array(*off).alias("errors"))
    # An origin learns from those before it; there are a few rows, one per origin.
    taught = (errors.select(F.explode(F.sequence(F.col("ago") - learn_from, F.col("ago") - 1)).alias("ago"), F.posexplode("errors"))
              .groupBy("ago", "pos").agg(F.sum("col").alias("error")))
    best = taught.groupBy("ago").agg(F.min(F.struct("error", "pos"))["pos"].alias("choice"))
    return (judged.where(F.col("ago") <= past).join(best, "ago", "left")
            .select("origin_date", *PAGE_KEYS, "last_impressions",
                    F.get("forecasts", F.coalesce("choice", F.lit(0))).alias("forecast_impressions"), "actual_impressions"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """``model``, ``metric`` and ``value``: mean absolute and root mean squared error over all past origins."""
    past = forecasts.where("actual_impressions is not null")
    models = {"forecast": "forecast_impressions", "naive": "last_impressions"}
    off = {model: F.col(column) - F.col("actual_impressions").cast("double") for model, column in models.items()}
    found = past.agg(*[F.struct(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")).alias(m) for m, e in off.items()])
    return found.select(F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(metric).alias("metric"), F.col(m)[metric].alias("value"))
                                           for m in models for metric in ("mae", "rmse")])))
