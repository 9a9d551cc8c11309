"""Sinks: ordered exports, reusable tables, metrics tables and month partitions.

Written tables double as lineage cuts: reading one back gives later stages a
short plan that a lost executor can recompute from storage, not from the raw
inputs. Every location passed in is written with ``overwrite``; callers take a
fresh path per run (see ``contentscope.session.new_work_path``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentscope.operators.ordering import OrderKey, asc, global_row_number


def write_ordered_csv(df: DataFrame, path: str, columns: Sequence[str], order: Sequence[OrderKey]) -> None:
    """Headered CSV of ``columns`` whose part files, read in name order, follow ``order``.

    A global sort range-partitions the rows, so part 0 holds the first range:
    no single task ever holds the whole queue.
    """
    (df.select(*columns).orderBy(*[k.sort_expr() for k in order])
     .write.mode("overwrite").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                order: Sequence[OrderKey] = ()) -> None:
    """Parquet table, optionally partitioned and sorted."""
    if order:
        df = df.orderBy(*[k.sort_expr() for k in order])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     order: Sequence[OrderKey] = ()) -> DataFrame:
    """Write an expensive result once and continue from the stored copy."""
    write_table(df, path, order=order)
    return spark.read.parquet(path)


METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def write_metrics(df: DataFrame, path: str) -> None:
    """Run metrics as a long JSON table ``(model, metric, value)``."""
    df.select(F.col("model").cast("string"), F.col("metric").cast("string"),
              F.col("value").cast("double")).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).json(path)


#: Folders that a task keeps open while it writes. Only the rows of further ones are sorted first.
OPEN_FOLDERS = 100


def write_folders(rows: DataFrame, path: str, by: Sequence[str] = ("month",), mode: str = "overwrite") -> None:
    """Parquet with one folder for each value of ``by``, written as the rows come.

    Otherwise Spark sorts all rows of a task by folder first. Daily facts take
    little room in Parquet but much in memory, so that these sorts spill.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_FOLDERS)
    try:
        rows.write.mode(mode).partitionBy(*by).parquet(path)
    finally:
        conf.set(setting, before)


def write_month_partitions(daily: DataFrame, path: str) -> None:
    """Store the daily fact partitioned by ``month`` (one folder per month)."""
    write_folders(daily, path)


def read_months(spark: SparkSession, path: str, months: Sequence[str],
                schema: T.StructType | None = None) -> DataFrame:
    """Read only the chosen month partitions; the predicate prunes folders at planning time.

    Pass the table's schema to keep ``month`` a string rather than an inferred type.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col("month").isin(list(months)))


#: Tokens a headered CSV export uses for missing values (pandas' default list).
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                   "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


#: Reads as null where a field is missing. No field holds it, so that an empty text in quotes stays a text.
MISSING = "\0missing\0"


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV export read as text; missing-value tokens become null, except in ids.

    An id is null only where nothing stands between the commas; ``""`` is an empty id.

    Columns bind by header name; when the file has no ``source_row``, an
    line number in the order of file names is added so first-occurrence rules stay defined.
    """
    raw = spark.read.options(header=True, inferSchema=False, escape='"', multiLine=True, nullValue=MISSING).csv(path)
    cols = {c: F.when(F.col(c).isin(list(CSV_NULL_TOKENS)), F.lit(None)).otherwise(F.col(c)) for c in raw.columns if c not in ("content_id", "client_id")}
    if "source_row" in raw.columns:
        return raw.withColumns({**cols, "source_row": F.col("source_row").cast("long")})
    # Spark may read files in any order; within one, ids increase from line to line.
    place = {"_file": F.col("_metadata.file_path"), "_block": F.col("_metadata.file_block_start"),
             "_line": F.monotonically_increasing_id()}
    lines = raw.select("*", *[column.alias(name) for name, column in place.items()]).withColumns(cols)
    return global_row_number(lines, [asc(name) for name in place], "source_row", out_type="long").drop(*place)
