"""Warehouse scans: the four content-performance tables and the snapshot export.

Each table is a Parquet dataset named ``<root>/<name>.parquet`` (a single file
or a folder, partitioned or not). Reads are lazy: Catalyst prunes columns and
pushes filters into the scan (Parquet row-group statistics skip dates outside
a window), and an opt-in ``month`` predicate prunes partitions of a
month-partitioned daily fact whose months are known to match its dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_TABLES = ("dim_clients", "dim_content", "fact_content_daily", "fact_content_query")
SNAPSHOT_TABLE = "content_snapshot"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One named table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_content_daily")


def read_warehouse(spark: SparkSession, root: str, register: bool = True) -> dict[str, DataFrame]:
    """The four warehouse tables by name, each also registered as a temp view."""
    tables = {name: read_table(spark, root, name) for name in WAREHOUSE_TABLES}
    if register:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


def latest_report_date(daily: DataFrame) -> dt.date:
    """The table-wide latest ``report_date``, resolved once as a driver-side literal.

    Passing the anchor as a literal (instead of a cross-joined one-row subquery)
    lets every later window filter reach the Parquet scan and prune months.
    """
    value = daily.agg(F.max("report_date")).first()[0]
    if value is None:
        raise ValueError("the daily fact is empty: no latest report date")
    return value


def month_of(day: dt.date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


def date_window(start_exclusive: dt.date | None, end_inclusive: dt.date | None,
                prune_months: bool = False) -> Column:
    """``start < report_date <= end`` on the date column, pushed down to the scan.

    With ``prune_months`` the matching ``month`` range is added as well, which
    prunes month partitions at planning time. That is only right for a table
    whose ``month`` always equals the month of ``report_date``, so it is off
    unless the caller vouches for that.
    """
    cond = F.lit(True)
    if start_exclusive is not None:
        cond = cond & (F.col("report_date") > F.lit(start_exclusive))
        if prune_months:
            cond = cond & (F.col("month") >= F.lit(month_of(start_exclusive)))
    if end_inclusive is not None:
        cond = cond & (F.col("report_date") <= F.lit(end_inclusive))
        if prune_months:
            cond = cond & (F.col("month") <= F.lit(month_of(end_inclusive)))
    return cond


def days_before(day: dt.date, days: int) -> dt.date:
    return day - dt.timedelta(days=days)
