"""The clean daily fact as a stored table that takes late and corrected deliveries.

A delivery can change months of any age: a late row may also remove a clean one
that has the same key. Only months that a delivery touches are checked again,
and only those whose clean rows changed are written, each to a new folder. A log
says for each month which folder is current. It is written last, so readers see
the state before a delivery until the delivery is done, even if a job dies.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentscope.operators.deliveries import checked_daily
from contentscope.operators.warehouse import DAILY_COLUMNS
from contentscope.sources.sinks import write_folders
from contentscope.sources.warehouse import days_before, month_of

LOG_SCHEMA = ("delivery int, month string, clean_rows long, clean_impressions long, rewritten boolean, "
              "clean_digest long, clean_from int, aside_rows long, aside_digest long, aside_from int, latest date")


@dataclass(frozen=True)
class FactStore:
    """A clean daily fact under ``path``, a folder in shared storage that nothing else writes to.

    ``schema`` is that of the deliveries.
    """

    spark: SparkSession
    path: str
    schema: T.StructType

    def log(self, deliveries: int) -> DataFrame:
        """One row for each of the first ``deliveries`` and each month delivered until then."""
        paths = [f"{self.path}/log/{i}" for i in range(1, deliveries + 1)]
        return self.spark.read.schema(LOG_SCHEMA).parquet(*paths)

    def _rows(self, kind: str, months: dict[str, int], schema: T.StructType) -> DataFrame:
        """Rows of some months, each from the delivery that wrote it last."""
        paths = [f"{self.path}/{kind}/{delivery}/month={month}" for month, delivery in sorted(months.items())]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _current(self, kind: str, delivery: int) -> DataFrame:
        """The clean rows or those set aside, as they were after a delivery."""
        column = f"{kind}_from"
        months = self.log(delivery).where((F.col("delivery") == delivery) & F.col(column).isNotNull())
        schema = T.StructType([self.schema[c] for c in DAILY_COLUMNS if c != "month"])
        if kind == "aside":
            schema.add("reasons", T.ArrayType(T.StringType()))
        found = self._rows(kind, {r["month"]: r[column] for r in months.collect()}, schema)  # one row for each month
        return found.withColumn("month", F.date_format("report_date", "yyyy-MM")).select(
            *DAILY_COLUMNS, *(["reasons"] if kind == "aside" else []))

    def clean(self, delivery: int) -> DataFrame:
        """The clean fact after a delivery."""
        return self._current("clean", delivery)

    def aside(self, delivery: int) -> DataFrame:
        """The rows set aside after a delivery, with all their reasons."""
        return self._current("aside", delivery)

    def take(self, rows: DataFrame, clients: DataFrame, delivery: int, lag: int = 3) -> None:
        """Takes delivery number ``delivery`` (from 1, without gaps) into the store.

        Afterwards the clean rows are those that ``checked_daily`` finds clean
        among all rows delivered so far. Rows delivered before change nothing.
        """
        dated = rows.withColumn("month", F.date_format("report_date", "yyyy-MM")).select(*DAILY_COLUMNS)
        seen = Observation()  # gathered while the rows are written, so they aren't read again for it
        dated = dated.observe(seen, F.max("report_date").alias("latest"), F.collect_set("month").alias("months"),
                              F.count_if(F.col("report_date").isNull()).alias("undated"))
        write_folders(dated, f"{self.path}/delivered/{delivery}", mode="error")
        if seen.get["undated"]:
            raise TypeError(f"delivery {delivery} has {seen.get['undated']} rows without report_date")
        paths = [f"{self.path}/delivered/{i}" for i in range(1, delivery + 1)]
        parts = [self.spark.read.schema(dated.schema).parquet(path) for path in paths]
        # What reaches the driver has one row for each month.
        before = {r["month"]: r for r in self.log(delivery - 1).where(F.col("delivery") == delivery - 1).collect()} if delivery > 1 else {}
        previous = max((r["latest"] for r in before.values()), default=dt.date.min)
        latest = max(previous, seen.get["latest"] or previous)
        touched = set(seen.get["months"])
        if before and latest > previous:  # rows that were too fresh until now
            touched |= {m for m in before if m >= month_of(days_before(previous, lag))}
        delivered = reduce(DataFrame.unionByName, parts).where(F.col("month").isin(sorted(touched)))
        checked = checked_daily(delivered, clients, latest, lag, reused=True)
        found = {r["month"]: r.asDict() for r in month_states(checked).collect()}

        log, changed = [], {"clean": [], "aside": []}
        for month in sorted({*before, *found}):
            state = before[month].asDict() if month in before else dict.fromkeys(
                ("clean_rows", "clean_digest", "aside_rows", "aside_digest"), 0) | {"clean_from": None, "aside_from": None}
            new = state | found.get(month, {}) | {"delivery": delivery, "latest": latest}
            for kind, months_of_kind in changed.items():
                if any(new[f"{kind}_{c}"] != state[f"{kind}_{c}"] for c in ("rows", "digest")):
                    new[f"{kind}_from"] = delivery if new[f"{kind}_rows"] else None
                    months_of_kind.append(month)
            log.append(new | {"rewritten": month in changed["clean"]})
        for kind, some in changed.items():
            chosen = checked.where(F.col("month").isin(some) & ((F.size("reasons") == 0) == (kind == "clean")))
            if some:
                write_folders(chosen.drop(*["reasons"] * (kind == "clean")), f"{self.path}/{kind}/{delivery}", mode="error")
        names = [field.split()[0] for field in LOG_SCHEMA.split(", ")]
        (self.spark.createDataFrame([tuple(row[c] for c in names) for row in log], LOG_SCHEMA).coalesce(1)
         .write.parquet(f"{self.path}/log/{delivery}"))


def month_states(checked: DataFrame) -> DataFrame:
    """For each month: rows, impressions and a digest of its clean rows, and rows and digest of those set aside."""
    clean = F.size("reasons") == 0
    digest = F.xxhash64(*DAILY_COLUMNS, "reasons")
    return checked.groupBy("month").agg(
        F.count_if(clean).alias("clean_rows"), F.count_if(~clean).alias("aside_rows"),
        F.coalesce(F.sum(F.when(clean, F.col("gsc_impressions"))), F.lit(0)).alias("clean_impressions"),
        F.coalesce(F.bit_xor(F.when(clean, digest)), F.lit(0)).alias("clean_digest"),
        F.coalesce(F.bit_xor(F.when(~clean, digest)), F.lit(0)).alias("aside_digest"))
