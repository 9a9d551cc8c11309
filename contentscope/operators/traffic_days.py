"""Days on which a page's search impressions leapt or collapsed against its own recent weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentscope.operators.warehouse import PAGE_KEYS


def median(values: Column) -> Column:
    """The median of an array without nulls; the middle two are averaged."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.floor((F.size(values) - 1) / 2).cast("int"))
            + F.get(ordered, F.floor(F.size(values) / 2).cast("int"))) / 2


#: Delivered rows that one task takes in to fill gaps and compare days. More would be sorted on disk.
TASK_ROWS = 100_000


def every_day(checked: DataFrame, busy: float = 0, busy_days: int = 0) -> DataFrame:
    """Each page's impressions ``x`` on every date from its first clean row to the table's last one.

    ``checked`` has the delivered rows with ``reasons`` for setting them aside. A
    date without rows had no impressions; one with only rows that were set aside
    has a null. Gaps are filled from each row to the next, so the calendar is
    never joined. Pages with fewer than ``busy_days`` delivered dates of at least
    ``busy`` impressions are left out before that.
    """
    clean = F.size("reasons") == 0
    end, rows = checked.agg(F.max(F.when(clean, F.col("report_date"))), F.count(F.lit(1))).first()
    tasks = max(-(-rows // TASK_ROWS), checked.sparkSession.sparkContext.defaultParallelism)
    known = F.when(clean, F.greatest("gsc_impressions", F.lit(0)))
    # All that follows is done page by page, so one shuffle by page serves it.
    days = (checked.where(F.col("report_date") <= F.lit(end)).select(*PAGE_KEYS, "report_date", known.alias("x"))
            .repartition(tasks, *PAGE_KEYS).groupBy(*PAGE_KEYS, "report_date").agg(F.max("x").alias("x")))
    page = Window.partitionBy(*PAGE_KEYS)
    following = F.coalesce(F.lead("report_date").over(page.orderBy("report_date")), F.date_add(F.lit(end), 1))
    # The step that needs the dates in order comes first, so that its sort serves the other one too.
    days = (days.withColumn("days", F.datediff(following, "report_date"))
            .withColumns({"first": F.min(F.when(F.col("x").isNotNull(), F.col("report_date"))).over(page),
                          "busy_days": F.count_if(F.col("x") >= busy).over(page)})
            .where((F.col("report_date") >= F.col("first")) & (F.col("busy_days") >= busy_days)))
    return days.select(*PAGE_KEYS, "report_date", "x", F.explode(F.expr("sequence(0, days - 1)")).alias("after")).select(
        *PAGE_KEYS, F.expr("date_add(report_date, after)").alias("report_date"),
        F.when(F.col("after") == 0, F.col("x")).otherwise(0).alias("x"))


def unusual_days(checked: DataFrame, days: int = 28, least_known: int = 21, least_usual: float = 10,
                 times: float = 5, least_spread: float = 0.25) -> DataFrame:
    """Pages and dates whose impressions lie far from those of the ``days`` before.

    What is usual is the median, and how much a page varies is the median
    distance from it on a logarithmic scale, so single odd days among them change
    little. ``deviation`` is the logarithm of how many times the usual it was.
    """
    page = Window.partitionBy(*PAGE_KEYS)
    # A median can't reach the least usual value unless half of the known days do. That leaves out most pages.
    half = (least_known + 1) // 2
    rows = every_day(checked, least_usual, half if least_usual > 0 else 0).withColumn(
        "recent", F.collect_list("x").over(page.orderBy("report_date").rowsBetween(-days, -1)))  # leaves nulls out
    rows = rows.where(F.col("x").isNotNull() & (F.size("recent") >= least_known)
                      & (F.size(F.filter("recent", lambda y: y >= least_usual)) >= half))
    # Exploding its single value has the median worked out once for each row, not wherever it is used.
    rows = rows.withColumn("usual_impressions", F.explode(F.array(median(F.col("recent")))))

    def distance(value: Column) -> Column:
        return F.log((1 + value) / (1 + F.col("usual_impressions")))

    distances = F.explode(F.array(F.transform("recent", lambda y: F.abs(distance(y)))))
    rows = (rows.where(F.col("usual_impressions") >= least_usual).withColumn("distances", distances)
            .withColumns({"spread": median(F.col("distances")), "deviation": distance(F.col("x"))}))
    limit = times * F.greatest(1.4826 * F.col("spread"), F.lit(least_spread))
    return rows.where(F.abs("deviation") >= limit).select(
        "report_date", *PAGE_KEYS, F.col("x").alias("impressions"), "usual_impressions", "spread", "deviation",
        F.when(F.col("deviation") > 0, "spike").otherwise("drop").alias("direction"))
