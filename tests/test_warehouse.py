"""Warehouse jobs without reference SQL: agreement with checked jobs, and rule cases on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from contentscope.catalog import JOBS
from contentscope.operators.diagnosis import diagnose

from table_checks import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_page_snapshot_agrees_with_checked_jobs(spark, scale):
    root = data_root(scale)
    snap = JOBS["page_snapshot_from_daily"].run(spark, root).toPandas().set_index("content_id")
    rates = JOBS["page_90d_rates"].run(spark, root).toPandas()
    trend = JOBS["page_trend_class"].run(spark, root).toPandas()
    tiers = JOBS["page_tiers"].run(spark, root).toPandas().set_index("content_hash_id")
    assert snap.index.is_unique
    for _, r in rates.iterrows():
        if r["content_hash_id"] not in snap.index:
            continue
        s = snap.loc[r["content_hash_id"]]
        if s["client_id"] != r["client_hash_id"]:
            continue
        for c in ("impressions_90d", "clicks_90d", "sessions_90d", "days_with_impressions", "days_with_sessions"):
            assert s[c] == r[c], (c, r["content_hash_id"])
        assert abs(s["avg_position"] - r["avg_position"]) < 1e-9
    for _, r in trend.iterrows():
        if r["content_hash_id"] in snap.index and snap.loc[r["content_hash_id"]]["client_id"] == r["client_hash_id"]:
            assert snap.loc[r["content_hash_id"]]["trend_direction"] == r["trend_direction"]
    for page, r in tiers.iterrows():
        for c in ("age_tier", "freshness_tier", "word_count_tier", "char_count_tier", "impression_tier"):
            a, b = snap.loc[page][c], r[c]
            assert (a is None and b is None) or a == b, (c, page, a, b)


def test_warehouse_queue_ranks_every_eligible_page(spark):
    queue = JOBS["warehouse_refresh_queue"].run(spark, data_root("sf0.001")).toPandas()
    assert sorted(queue["baseline_rank"]) == list(range(1, len(queue) + 1))
    assert queue["content_id"].is_unique
    assert (queue["impressions_90d"] > 0).all() and (queue["content_age_days"] >= 90).all()


def test_decline_diagnosis_rules(spark):
    # Made-up daily rows for one client: each page is shaped to reach one diagnosis.
    end = dt.date(2026, 6, 30)
    rows = []

    def add(page, prior, recent_first, recent_second, clicks=(0, 0), pos=(5.0, 5.0), client="c1"):
        for d in range(60):
            day = end - dt.timedelta(days=3 + d)
            if d < 15:
                imp, clk, p = recent_second, clicks[1], pos[1]
            elif d < 30:
                imp, clk, p = recent_first, clicks[1], pos[1]
            else:
                imp, clk, p = prior, clicks[0], pos[0]
            rows.append((day, client, page, imp, clk, p))

    add("real", 100, 20, 20)
    add("lost", 100, 30, 30)            # its sibling gains what it loses
    add("gainer", 50, 130, 130)
    add("blip", 100, 100, 10)           # drop only in the last half: noise
    add("tiny", 2, 0, 0)                # too little volume: noise
    add("clicks", 100, 100, 100, clicks=(50, 10))
    add("steady", 100, 100, 100)
    for p in range(6):                   # stable pages keep the site level up
        add(f"site{p}", 500, 500, 500)
    for p in range(3):                   # a second client whose whole site drops together
        add(f"season{p}", 200, 80, 80, client="c2")
    daily = spark.createDataFrame(
        rows, "report_date date, client_hash_id string, content_hash_id string, gsc_impressions long, "
              "gsc_clicks long, gsc_avg_position double")
    pages = (["real", "lost", "gainer", "blip", "tiny", "clicks", "steady"] + [f"site{p}" for p in range(6)]
             + [f"season{p}" for p in range(3)])
    keywords = {"lost": "kw1", "gainer": "kw1"}
    content = spark.createDataFrame([(p, keywords.get(p)) for p in pages], "content_hash_id string, keyword_hash_id string")
    queries = spark.createDataFrame([("c1", "real", "q1", 10)],
                                    "client_hash_id string, content_hash_id string, query_hash_id string, "
                                    "impressions_90d long")
    got = {r["content_hash_id"]: r["diagnosis"] for r in diagnose(daily, content, queries, end).collect()}
    assert got["real"] == "real_decline"
    assert got["lost"] == "absorbed_by_sibling"
    assert got["blip"] == "noise" and got["tiny"] == "noise"
    assert got["clicks"] == "click_loss"
    assert got["steady"] == "no_decline" and got["gainer"] == "no_decline"
    assert {got[f"season{p}"] for p in range(3)} == {"seasonal"}
