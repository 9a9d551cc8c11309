"""Cleaning, reason codes, actions and confidence at their thresholds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contentscope.functions.numbers import parse_decimal, parse_decimal_sql, pct
from contentscope.operators.cleaning import MissingColumnsError, prepare_features
from contentscope.operators.scoring import (
    RULES, baseline_action, baseline_queue, baseline_reasons, confidence_label, final_action, final_reasons)

BASE = dict(impressions_90d=0, days_since_last_update=0, trend_direction="flat", word_count=0, avg_position=0.0,
            content_age_days=0, ctr=0.0, sessions_90d=0, engagement_rate=0.0, scroll_rate=0.0)
SCHEMA = ("impressions_90d long, days_since_last_update long, trend_direction string, word_count long, "
          "avg_position double, content_age_days long, ctr double, sessions_90d long, engagement_rate double, "
          "scroll_rate double")


def reasons_of(spark, **overrides):
    row = dict(BASE, **overrides)
    df = spark.createDataFrame([tuple(row[k] for k in BASE)], SCHEMA)
    out = df.select(baseline_reasons(RULES).alias("r")).first()["r"]
    return list(out)


@pytest.mark.parametrize("overrides,code,holds", [
    (dict(days_since_last_update=180, impressions_90d=500), "stale_visible_page", True),
    (dict(days_since_last_update=179, impressions_90d=500), "stale_visible_page", False),
    (dict(trend_direction="DOWN", impressions_90d=100), "declining_with_demand", True),
    (dict(trend_direction="down", impressions_90d=99), "declining_with_demand", False),
    (dict(word_count=1199, impressions_90d=250), "thin_visible_page", True),
    (dict(word_count=1200, impressions_90d=250), "thin_visible_page", False),
    (dict(word_count=0, impressions_90d=250), "thin_visible_page", False),
    (dict(avg_position=10.0, content_age_days=180), "page_one_decay_risk", True),
    (dict(avg_position=10.1, content_age_days=180), "page_one_decay_risk", False),
    (dict(impressions_90d=500, avg_position=20.0, ctr=0.49), "low_ctr_visible_page", True),
    (dict(impressions_90d=500, avg_position=20.0, ctr=0.5), "low_ctr_visible_page", False),
    (dict(sessions_90d=30, engagement_rate=29.9), "low_engagement_visible_page", True),
    (dict(sessions_90d=30, engagement_rate=0.0, scroll_rate=30.0), "low_engagement_visible_page", False),
])
def test_reason_thresholds(spark, overrides, code, holds):
    assert (code in reasons_of(spark, **overrides)) == holds


def test_fallback_reason_and_order(spark):
    assert reasons_of(spark) == ["general_refresh_review"]
    both = reasons_of(spark, days_since_last_update=200, impressions_90d=600, trend_direction="down")
    assert both[:2] == ["stale_visible_page", "declining_with_demand"]


def test_actions_first_match(spark):
    df = spark.createDataFrame([
        (["thin_visible_page", "low_ctr_visible_page"],), (["low_ctr_visible_page", "stale_visible_page"],),
        (["declining_with_demand"],), (["page_one_decay_risk"],)], "r array<string>")
    got = [r[0] for r in df.select(baseline_action(F.col("r"))).collect()]
    assert got == ["expand_and_refresh", "refresh_and_review_ctr", "refresh", "monitor"]


def test_final_reasons_and_actions(spark):
    df = spark.createDataFrame([
        ("stale_visible_page", 0.7, 600, 10.0, 0.1, 40, 50.0, 50.0),
        ("general_refresh_review", 0.1, 100, 0.0, 0.0, 0, 0.0, 0.0),
        ("declining_with_demand", 0.2, 100, 0.0, 0.0, 40, 10.0, 0.0),
    ], "codes string, p double, impressions_90d long, avg_position double, ctr double, sessions_90d long, "
       "engagement_rate double, scroll_rate double")
    out = df.select(final_reasons(F.col("codes"), F.col("p")).alias("r")).withColumn("a", final_action(F.col("r")))
    rows = out.collect()
    assert list(rows[0]["r"]) == ["stale_visible_page", "model_decline_risk", "visible_model_opportunity",
                                  "ctr_review_candidate"]
    assert rows[0]["a"] == "refresh_and_review_ctr"
    assert list(rows[1]["r"]) == ["general_refresh_review"] and rows[1]["a"] == "monitor"
    assert rows[2]["a"] == "refresh_and_review_engagement"


def test_confidence_label(spark):
    df = spark.createDataFrame([(90.0, 0.6, 600, 10), (90.0, 0.4, 600, 10), (50.0, 0.9, 600, 10), (10.0, 0.9, 600, 10)],
                               "s double, p double, impressions_90d long, sessions_90d long")
    got = [r[0] for r in df.select(confidence_label(F.col("s"), F.col("p"), 80.0, 40.0)).collect()]
    assert got == ["high", "medium", "medium", "low"]


def raw_snapshot(spark, rows):
    cols = ["content_id", "client_id", "impressions_90d", "sessions_90d", "content_age_days", "trend_direction",
            "word_count", "content_type", "source_row"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" if c != "source_row" else f"{c} long" for c in cols))


def test_cleaning_parses_junk_and_keeps_first_line(spark):
    # Made-up export lines: junk numbers, a repeated page id and an ineligible young page.
    rows = [
        ("p1", "c1", "1200", "12.0", "400", "Down", "x", "nan", 5),
        ("p1", "c1", "999", "3", "401", "up", "10", "article", 2),
        ("p2", "c2", "inf", "1", "500", "up", "10", "", 3),
        ("p3", "c2", " 300 ", "NaN", "100", None, "1234.9", "article", 4),
        ("p4", "c3", "50", "1", "30", "up", "1", "article", 1),
    ]
    got = {r["content_id"]: r for r in prepare_features(raw_snapshot(spark, rows)).collect()}
    assert set(got) == {"p1", "p3"}
    assert got["p1"]["impressions_90d"] == 999 and got["p1"]["source_row"] == 2
    assert got["p3"]["impressions_90d"] == 300 and got["p3"]["sessions_90d"] == 0
    assert got["p3"]["word_count"] == 1234 and got["p3"]["trend_direction"] == "unknown"
    assert got["p3"]["is_declining_label"] == 0 and got["p3"]["content_type"] == "article"


def test_cleaning_fails_naming_missing_columns(spark):
    df = spark.createDataFrame([("p1", "c1")], "content_id string, client_id string")
    with pytest.raises(MissingColumnsError, match="impressions_90d"):
        prepare_features(df)


def test_baseline_queue_rejects_empty_input(spark):
    rows = [("p4", "c3", "50", "1", "30", "up", "1", "article", 1)]
    with pytest.raises(ValueError):
        baseline_queue(prepare_features(raw_snapshot(spark, rows)))


def test_coerce_boolean(spark):
    from contentscope.operators.cleaning import coerce_boolean
    df = spark.createDataFrame([("TRUE",), ("1",), ("Yes",), ("y",), ("no",), ("",), (None,), ("2",)], "v string")
    got = [r[0] for r in df.select(coerce_boolean(F.col("v"))).collect()]
    assert got == [True, True, True, True, False, False, False, False]


def test_filter_volume(spark):
    from contentscope.operators.cleaning import filter_volume
    df = spark.createDataFrame([(99, 5), (100, 0), (5, 1), (0, 3)], "impressions_90d long, clicks_90d long")
    assert sorted(r[0] for r in filter_volume(df, 100).collect()) == [100]
    assert sorted(r[0] for r in filter_volume(df, None, require_clicks=True).collect()) == [5, 99]


def test_split_overlap(spark):
    from contentscope.operators.audits import split_overlap
    df = spark.createDataFrame([("train", "u1", "k1"), ("test", "u1", None), ("train", "u2", "k1"),
                                ("test", "u3", "k2"), ("test", None, "k1")], "split string, url string, kw string")
    got = sorted(tuple(r) for r in split_overlap(df, "split", ["url", "kw"]).collect())
    assert got == [("kw", "k1", 2, 1), ("url", "u1", 1, 1)]


def test_numbers_are_decimal_and_rates_round_half_up(spark):
    texts = [("12", 12.0), ("12d", None), ("7f", None), (" -1.5e2 ", -150.0), (".5", 0.5), ("inf", None), ("NaN", None), ("", None)]
    df = spark.createDataFrame(texts, "t string, v double")
    for row in df.select("v", parse_decimal("t").alias("a"), F.expr(parse_decimal_sql("t")).alias("b")).collect():
        assert row["a"] == row["b"] == row["v"]
    assert spark.range(1).select(pct(F.lit(29), F.lit(20000))).first()[0] == 0.15
