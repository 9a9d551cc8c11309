"""Metrics over resamples of clients against the same metrics of a table with the drawn pages written out."""

from __future__ import annotations

import random

import pytest
from contentscope.operators import metrics as M
from contentscope.operators import resampling
from contentscope.operators.ordering import Bucketing, tag_buckets
from contentscope.operators.resampling import client_draws, difference_intervals, resampled_metrics
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def scored(spark):
    chosen = random.Random(1)
    rows = []
    for page in range(400):
        client, label = chosen.choice([None, *"abcdefgh"]), chosen.randint(0, 1)
        good = round(label * 0.3 + chosen.random(), 1)  # many ties
        for scorer, score in (("good", good), ("same", good), ("chance", chosen.random())):
            rows.append((scorer, f"p{page:03}", client, label, score))
    return spark.createDataFrame(rows, "scorer string, content_id string, client_id string, label int, score double").persist()


def test_a_resample_is_the_table_with_its_pages_repeated(spark, scored):
    found = {(r["scorer"], r["resample"]): r for r in resampled_metrics(scored, 3).collect()}
    draws = client_draws(scored.select("client_id").distinct(), 3).withColumnRenamed("client_id", "_client")
    for resample in range(4):
        rows = (scored.join(draws.where(F.col("resample") == resample), F.col("client_id").eqNullSafe(F.col("_client")))
                .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "draws"))))
        expected = {(r["scorer"], r["metric"]): r["value"] for r in M.grouped_scorer_metrics(rows, "scorer", "label", "score").collect()}
        for scorer in ("good", "chance"):
            for metric in ("precision_at_50", "average_precision", "roc_auc"):
                assert found[scorer, resample][metric] == pytest.approx(expected[scorer, metric], abs=1e-12)


def test_draws_average_one(spark):
    clients = spark.range(500).select(F.col("id").cast("string").alias("client_id"))
    by_resample = client_draws(clients, 200).where("resample > 0").agg(F.sum("draws") / 200, F.max("draws")).first()
    assert by_resample[0] == pytest.approx(500, rel=0.02) and by_resample[1] >= 5


def test_equal_scorers_differ_by_nothing_and_better_ones_by_more_than_chance(scored):
    found = {(r["metric"], r["scorer_a"], r["scorer_b"]): r for r in difference_intervals(scored, ("good", "same", "chance"), 200).collect()}
    assert len(found) == 9
    same, better = found["roc_auc", "good", "same"], found["roc_auc", "good", "chance"]
    assert (same["difference"], same["lower"], same["upper"], same["excludes_zero"]) == (0, 0, 0, False)
    assert better["lower"] < better["difference"] < better["upper"] and better["excludes_zero"]


def test_a_ranking_is_cut_into_parts_and_not_repeated_for_each_resample(scored, monkeypatch):
    def found():
        return {(r["scorer"], r["resample"]): tuple(r)[2:] for r in resampled_metrics(scored, 60).collect()}

    whole, ranked = found(), []
    monkeypatch.setattr(resampling, "PART", Bucketing(rows_per_bucket=100))
    monkeypatch.setattr(resampling, "tag_buckets", lambda rows, *a: ranked.append(rows.count()) or tag_buckets(rows, *a))
    assert found() == whole and len(whole) == 3 * 61
    assert ranked[0] <= scored.count()
