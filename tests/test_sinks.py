"""Sources and sinks round-trip through fresh folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from contentscope.operators.ordering import asc, desc
from contentscope.sources.sinks import (
    read_metrics, read_months, read_snapshot_csv, write_metrics, write_month_partitions, write_ordered_csv)


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="contentscope-sink-"), name)


def test_ordered_csv_keeps_rank_order(spark):
    df = spark.range(500).select(F.col("id").alias("rank"), (F.col("id") * 7 % 13).alias("score"))
    path = fresh("queue")
    write_ordered_csv(df.repartition(7), path, ["rank", "score"], [desc("score"), asc("rank")])
    parts = sorted(p for p in os.listdir(path) if p.endswith(".csv"))
    lines = []
    for p in parts:
        with open(os.path.join(path, p)) as fh:
            rows = fh.read().splitlines()
        lines += rows[1:]
    got = [tuple(int(x) for x in line.split(",")) for line in lines]
    assert got == sorted(got, key=lambda r: (-r[1], r[0])) and len(got) == 500


def test_metrics_round_trip(spark):
    df = spark.createDataFrame([("forest", "roc_auc", 0.75), ("baseline", "roc_auc", None)],
                               "model string, metric string, value double")
    path = fresh("metrics")
    write_metrics(df, path)
    back = sorted(tuple(r) for r in read_metrics(spark, path).collect())
    assert back == [("baseline", "roc_auc", None), ("forest", "roc_auc", 0.75)]


def test_month_partitions_read_only_chosen_months(spark):
    df = spark.createDataFrame([("2026-05", 1), ("2026-06", 2), ("2026-06", 3), ("2026-04", 4)],
                               "month string, x int")
    path = fresh("daily")
    write_month_partitions(df, path)
    back = read_months(spark, path, ["2026-06"], schema=df.schema)
    assert sorted(r["x"] for r in back.collect()) == [2, 3]
    assert dict(back.dtypes)["month"] == "string"


def test_snapshot_csv_null_tokens(spark):
    path = fresh("snapshot.csv")
    with open(path, "w") as fh:
        # Made-up export lines with missing-value tokens.
        fh.write("content_id,client_id,impressions_90d\np1,c1,NA\np2,c1,120\np3,,nan\n")
    back = {r["content_id"]: r for r in read_snapshot_csv(spark, path).collect()}
    assert back["p1"]["impressions_90d"] is None and back["p2"]["impressions_90d"] == "120"
    assert back["p3"]["client_id"] is None and back["p3"]["impressions_90d"] is None
    assert len({r["source_row"] for r in back.values()}) == 3


def test_csv_export_keeps_quotes_and_the_order_of_files(spark, tmp_path):
    """Made-up lines: the second file is larger, so Spark reads it first."""
    (tmp_path / "part-0.csv").write_text('content_id,provider_used\na,"first ""quoted"", text"\n')
    (tmp_path / "part-1.csv").write_text("content_id,provider_used\n" + "a,later\n" * 500)
    rows = read_snapshot_csv(spark, str(tmp_path)).orderBy("source_row").collect()
    assert rows[0]["provider_used"] == 'first "quoted", text'
    assert [r["source_row"] for r in rows] == list(range(1, 502))


def test_csv_export_keeps_empty_and_null_ids_apart(spark):
    """Made-up lines with an empty id, a missing one, and text that looks like a missing value."""
    rows = [("", "c", "x"), (None, "c", ""), ("NA", "", None), ('a,"b\\\n', None, "nan")]
    df = spark.createDataFrame(rows, "content_id string, client_id string, provider_used string")
    path = fresh("ids")
    write_ordered_csv(df, path, df.columns, [asc("client_id")])
    back = {(r["content_id"], r["client_id"], r["provider_used"]) for r in read_snapshot_csv(spark, path).collect()}
    assert back == {("", "c", "x"), (None, "c", None), ("NA", "", None), ('a,"b\\\n', None, None)}


def test_month_folders_are_written_without_sorting(spark, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    df = spark.range(10).select("id", F.concat(F.lit("2026-0"), F.col("id") % 3 + 1).alias("month"))
    writer, before = type(df.write), spark.conf.get(setting)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, *a, **b: (seen.append(int(spark.conf.get(setting))), write(self, *a, **b))[1])
    path = fresh("months")
    write_month_partitions(df, path)
    assert seen[0] > 3 and spark.conf.get(setting) == before
    assert read_months(spark, path, ["2026-01"], df.schema).count() == 4
