"""Forecasts keep to what was known, and topics and matches on small made-up pages."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from contentscope.operators import forecast, topics, update_matches
from contentscope.plans.warehouse import clean_daily_fact, demand_forecast

from table_checks import data_root

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def clean(spark):
    return clean_daily_fact(spark, data_root("sf0.001")).select(
        "report_date", "client_hash_id", "content_hash_id", "gsc_impressions").toPandas()


def test_forecast_rows_equal_plain_sums(spark, clean):
    found = demand_forecast(spark, data_root("sf0.001")).toPandas()
    end = clean.report_date.max()
    expected = {}
    for ago in range(0, 169, 28):
        origin = end - ago * DAY
        for page, rows in clean.groupby(["client_hash_id", "content_hash_id"]):
            def total(first, last):
                return int(rows.gsc_impressions[(rows.report_date > first) & (rows.report_date <= last)].sum())
            last = total(origin - 28 * DAY, origin)
            if rows.report_date.min() <= origin - 55 * DAY and last >= 100:
                expected[(origin, *page)] = (last, total(origin, origin + 28 * DAY) if ago else None)
    got = {(r.origin_date, r.client_hash_id, r.content_hash_id):
           (r.last_impressions, None if pd.isna(r.actual_impressions) else int(r.actual_impressions)) for r in found.itertuples()}
    assert got == expected and len(found) == len(expected)
    assert (found.forecast_impressions >= 0).all()


def test_later_days_and_row_order_never_change_a_forecast(spark, clean):
    end = clean.report_date.max()
    origin = end - 84 * DAY
    changed = clean.sample(frac=1, random_state=3)
    changed.loc[changed.report_date > origin, "gsc_impressions"] *= 7  # made up: the future turns out differently

    def forecasts(rows):
        found = forecast.demand_forecast(spark.createDataFrame(rows), end).toPandas()
        return found[found.origin_date <= origin].set_index(["origin_date", "content_hash_id"]).forecast_impressions.to_dict()

    before = forecasts(clean)
    assert before and forecasts(changed) == before


def test_steady_growth_is_forecast_better_than_by_repeating(spark):
    days = [dt.date(2025, 1, 1) + i * DAY for i in range(400)]
    rows = [(d, "c", f"p{p}", int((20 + 10 * p) * 1.01 ** i)) for p in range(5) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "report_date date, client_hash_id string, content_hash_id string, gsc_impressions long")
    errors = {(r["model"], r["metric"]): r["value"]
              for r in forecast.forecast_errors(forecast.demand_forecast(df, days[-1])).collect()}
    assert errors["forecast", "mae"] < 0.5 * errors["naive", "mae"]
    assert forecast.demand_forecast(df.limit(0), days[-1]).count() == 0


def test_common_queries_link_no_pages(spark):
    content = spark.createDataFrame([("c", f"p{i}", "k" if i < 2 else None) for i in range(6)] + [("d", "q", "k")],
                                    "client_hash_id string, content_hash_id string, keyword_hash_id string")
    asked = [("c", f"p{i}", "common", 10 + i) for i in range(6)] + [("c", "p1", "rare", 1), ("c", "p2", "rare", 50)]
    queries = spark.createDataFrame(asked + [("d", "p5", "rare", 9)],
                                    "client_hash_id string, content_hash_id string, query_hash_id string, impressions_90d long")
    found = topics.page_topics(content, queries, most_pages=3).collect()
    assert {(r["content_hash_id"], r["topic_id"], r["topic_pages"], r["impressions"], r["is_leading"]) for r in found} == {
        ("p0", "p0", 3, 10, False), ("p1", "p0", 3, 12, False), ("p2", "p0", 3, 62, True)}


def test_nearest_pages_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 400
    ids = [f"p{i:03d}" for i in range(n)]
    before = np.exp(rng.uniform(np.log(60), np.log(3000), n)).astype(int)
    points = {p: (0 if i % 9 == 0 else int(x * rng.uniform(0.6, 1.6)), int(x)) for i, (p, x) in enumerate(zip(ids, before))}
    updated = {p: dt.date(2025, 5, 9) if i % 3 == 0 else None for i, p in enumerate(ids)}
    content = spark.createDataFrame([(p, "c", "guide", dt.date(2024, 1, 1), updated[p]) for p in ids],
                                    "content_hash_id string, client_hash_id string, content_type string, "
                                    "content_created_at date, content_updated_at date")
    daily = spark.createDataFrame([(p, dt.date(2025, month, 3), x) for p in ids for month, x in zip((3, 4, 6), (*points[p], 50)) if x],
                                  "content_hash_id string, report_date date, gsc_impressions long")
    clients = spark.createDataFrame([("c", None)], "client_hash_id string, gsc_data_start date")
    found = update_matches.updated_page_matches(content, clients, daily, dt.date(2025, 3, 1), dt.date(2025, 6, 30)).collect()

    def nearest(x):
        near = [(sum(abs(a - b) for a, b in zip(x, y)), p) for p, y in points.items() if updated[p] is None
                and all(2 * max(a, b) <= 3 * min(a, b) for a, b in zip(x, y))]
        return min(near)[1] if near else None

    assert {r["content_hash_id"]: r["match_content_hash_id"] for r in found} == {
        p: nearest(x) for p, x in points.items() if updated[p] and x[1] >= 100}
