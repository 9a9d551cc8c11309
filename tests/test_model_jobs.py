"""What each model job promises about its result, whatever the fitted model says."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contentscope.operators.splits import client_holdout
from contentscope.plans import models as P
from contentscope.plans.snapshot import prepared_pages

from table_checks import data_root

ROOT = data_root("sf0.01")


@pytest.fixture(scope="module")
def pages(spark):
    return prepared_pages(spark, ROOT).toPandas().set_index("content_id")


def test_final_queue_and_its_predictions(spark, pages):
    queue = P.final_refresh_queue(spark, ROOT).toPandas()
    assert sorted(queue["final_rank"]) == list(range(1, len(pages) + 1))
    assert set(queue["content_id"]) == set(pages.index)
    assert queue.sort_values("final_rank")["final_refresh_score"].is_monotonic_decreasing
    assert queue["best_model_probability"].between(0, 1).all()


def test_boosted_model_scores_every_page(spark, pages):
    scores = P.boosted_decline_model(spark, ROOT).toPandas()
    assert set(scores["content_id"]) == set(pages.index) and scores["probability"].between(0, 1).all()
    assert set(scores["split"]) == {"train", "test"}


def test_importances(spark):
    top = P.feature_importance_top(spark, ROOT).toPandas()
    for _, rows in top.groupby("model"):
        assert list(rows["rank"]) == list(range(1, len(rows) + 1)) and len(rows) <= 25
        assert rows["importance"].is_monotonic_decreasing and (rows["importance"] >= 0).all()
    shuffled = P.permutation_importance(spark, ROOT).toPandas()
    assert list(shuffled["rank"]) == list(range(1, len(shuffled) + 1)) and shuffled["feature"].is_unique
    assert (shuffled["drop"] - (shuffled["base_auc"] - shuffled["permuted_auc"])).abs().max() < 1e-12


def test_out_of_fold_scores_never_see_their_client(spark, pages):
    scores = P.out_of_fold_scores(spark, ROOT).toPandas()
    assert set(scores["content_id"]) == set(pages.index) and scores["content_id"].is_unique
    assert scores["probability"].between(0, 1).all()
    folds = scores.set_index("content_id")["fold"]
    assert folds.groupby(pages["client_id"].reindex(folds.index)).nunique().max() == 1


def test_archetypes_and_their_medians(spark, pages):
    clusters = P.cluster_archetypes(spark, ROOT).toPandas().set_index("content_id")
    assert set(clusters.index) == set(pages.index)
    assert clusters["k"].nunique() == 1 and set(clusters["cluster"]) == set(range(clusters["k"].iloc[0]))
    profiles = P.cluster_profiles(spark, ROOT).toPandas().set_index("cluster")
    groups = pages.groupby(clusters["cluster"].reindex(pages.index))
    assert profiles["pages"].to_dict() == groups.size().to_dict()
    assert profiles["median_word_count"].to_dict() == pytest.approx(groups["word_count"].median().to_dict())


def test_warehouse_models(spark):
    report = P.momentum_decline_model(spark, ROOT).toPandas()
    assert (report["support"] > 0).all() and report["precision"].between(0, 1).all()
    forward = P.forward_decline_model(spark, ROOT).toPandas()
    assert list(forward["metric"]) == list(P.FORWARD_METRICS)
    assert forward[["model_value", "rule_value", "base_rate"]].stack().between(0, 1).all()
    assert (forward["train_rows"] > forward["test_rows"]).all() and (forward["test_rows"] > 0).all()
    none = P.forward_decline_model(spark, ROOT, min_recent=10**12).select(F.sum("model_value"), F.sum("test_rows")).first()
    assert tuple(none) == (0, 0)


def test_risk_queue_ranks_today_s_visible_pages(spark):
    queue = P.future_risk_queue(spark, ROOT).toPandas()
    assert len(queue) and (queue["imp_recent30"] >= 100).all()
    expected = queue.sort_values(["decline_probability", "imp_recent30", "client_hash_id", "content_hash_id"],
                                 ascending=[False, False, True, True])
    assert list(expected["risk_rank"]) == list(range(1, len(queue) + 1))
    assert queue["decline_probability"].between(0, 1).all() and queue["decline_probability"].nunique() > 10


def test_playbook_names_every_archetype(spark, pages):
    book = P.archetype_playbook(spark, ROOT).toPandas()
    assert book["cluster"].is_unique and book["pages"].sum() == len(pages)
    assert book["stability"].between(0, 1).all() and book["stability"].max() > 0.5
    assert (book["archetype"].map(P.ARCHETYPE_ACTIONS) == book["suggested_action"]).all()


def test_worst_errors_are_held_out_and_ordered(spark, pages):
    errors = P.worst_model_errors(spark, ROOT).toPandas()
    held_out = client_holdout(prepared_pages(spark, ROOT)).where("split = 'test'").select("content_id").toPandas()
    assert len(errors) and set(errors["content_id"]) <= set(held_out["content_id"])
    said = (errors["probability"] >= 0.5).astype(int)
    assert (said != errors["is_declining_label"]).all()
    assert (said.map({1: "false_positive", 0: "false_negative"}) == errors["error_kind"]).all()
    for _, rows in errors.sort_values("error_rank").groupby(["content_type", "error_kind"]):
        assert list(rows["error_rank"]) == list(range(1, len(rows) + 1)) and len(rows) <= 3
        assert (rows["is_declining_label"] - rows["probability"]).abs().is_monotonic_decreasing
