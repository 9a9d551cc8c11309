"""How often jobs over the daily facts shuffle them. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from contentscope.operators import deliveries, page_age, traffic_days
from contentscope.operators.forecast import weekly_origins
from contentscope.operators.page_age import observed_blocks
from contentscope.operators.traffic_days import every_day, unusual_days


def daily(spark):
    return spark.range(60).select(
        F.expr("date_add(date'2026-01-01', int(id))").alias("report_date"), F.concat(F.lit("c"), F.col("id") % 2).alias("client_hash_id"),
        (F.col("id") % 2).cast("string").alias("content_hash_id"), F.col("id").alias("gsc_impressions"))


def shuffles(rows, capsys):
    capsys.readouterr()
    rows.explain()
    return re.findall(r"Exchange hashpartitioning\(([^)]*)", capsys.readouterr().out)


def test_page_ages_are_summed_without_a_shuffle_by_date(spark, capsys):
    content = spark.sql("select '0' content_hash_id, 'article' content_type, date'2026-01-01' content_created_at")
    blocks = observed_blocks(daily(spark), content, F.lit("2026-03-01").cast("date"), 30, 7)
    assert not any("report_date" in keys for keys in shuffles(blocks, capsys))
    assert [(r["age_block"], r["total"]) for r in blocks.orderBy("age_block").collect()] == [(0, 210), (1, 660)]


def test_page_ages_read_the_daily_rows_once(spark, monkeypatch, capsys):
    content = spark.sql("select '0' content_hash_id, 'article' content_type, date'2026-01-01' content_created_at")
    stored, store = [], page_age.store_and_reload
    monkeypatch.setattr(page_age, "store_and_reload", lambda spark, rows, path: stored.append(rows) or store(spark, rows, path))
    unknown = daily(spark).withColumns({"content_hash_id": F.lit(None).cast("string"), "gsc_impressions": F.lit(None).cast("long")})
    blocks = observed_blocks(daily(spark).unionByName(unknown), content, F.lit("2026-03-01").cast("date"), 30, 7)
    assert len(stored) == 1 and not any("report_date" in keys for keys in shuffles(stored[0], capsys))
    capsys.readouterr()
    blocks.explain()
    assert "Range" not in capsys.readouterr().out  # the made-up daily rows
    assert [(r["total"], r["before"]) for r in blocks.orderBy("age_block").collect()] == [(210, None), (660, 210)]


def test_every_day_shuffles_once_by_page(spark, capsys):
    days = every_day(daily(spark).withColumn("reasons", F.array().cast("array<string>")))
    assert len(shuffles(days, capsys)) == 1
    assert days.agg(F.count("*"), F.sum("x")).first() == (119, 1770)


def test_odd_days_are_found_with_two_sorts_in_small_tasks(spark, monkeypatch, capsys):
    # Page 0 leaps on its last day, page 1 never has enough impressions, and page 2 has none that are known.
    n = F.when(F.col("page") == 1, 9).when(F.col("day") == 59, 900).otherwise(30)
    checked = spark.range(180).selectExpr("id % 3 page", "int(id / 3) day").select(
        F.expr("date_add(date'2026-01-01', day)").alias("report_date"), F.concat(F.lit("c"), F.col("page") % 2).alias("client_hash_id"),
        F.col("page").cast("string").alias("content_hash_id"), n.cast("long").alias("gsc_impressions"),
        F.when(F.col("page") == 2, F.array(F.lit("restated"))).otherwise(F.array().cast("array<string>")).alias("reasons"))
    monkeypatch.setattr(traffic_days, "TASK_ROWS", 2)
    found = unusual_days(checked)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bSort \[", plan)) == 2
    assert re.findall(r"Exchange hashpartitioning\([^)]*, (\d+)\)", plan) == ["90"]
    assert [(r["content_hash_id"], r["impressions"], r["direction"]) for r in found.collect()] == [("0", 900, "spike")]
    assert every_day(checked).count() == 120 and every_day(checked, 10, 11).count() == 60


def test_weeks_are_summed_after_the_only_shuffle(spark, capsys):
    rows = weekly_origins(daily(spark), dt.date(2026, 3, 1), 1, 1)
    capsys.readouterr()
    rows.explain()
    _, before = capsys.readouterr().out.split("Exchange")  # plans are printed from the last step to the first
    assert "Aggregate" not in before
    assert [(r["client_hash_id"], r["last_impressions"]) for r in rows.orderBy("client_hash_id").collect()] == [("c0", 630), ("c1", 644)]


def test_each_task_counts_few_keys_whatever_the_session_s_partitions(spark, monkeypatch, capsys):
    keys = daily(spark).select((F.col("gsc_impressions") % 50).alias("_key"))
    counted = []
    store = deliveries.store_and_reload
    monkeypatch.setattr(deliveries, "COUNTED_KEYS", 4)
    monkeypatch.setattr(deliveries, "store_and_reload", lambda spark, rows, path: counted.append(rows) or store(spark, rows, path))
    assert sorted(r["_key"] for r in deliveries.repeated_keys(keys).collect()) == list(range(10))
    assert any(keys.endswith(", 15") for keys in shuffles(counted[0], capsys))
