"""Splits, model invariants and explanations on the prepared sf0.01 pages."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from contentscope.operators import metrics as M
from contentscope.operators import models as ML
from contentscope.operators.signals import Claim, signal_verdicts, verdict
from contentscope.operators.splits import client_folds, client_holdout, stratified_split
from contentscope.plans import models as P
from contentscope.plans.snapshot import prepared_pages

from table_checks import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="module")
def prepared(spark, root):
    return prepared_pages(spark, root)


@pytest.fixture(scope="module")
def modelling(spark, root):
    return P.modelling_rows(spark, root)


def test_client_holdout_keeps_clients_apart(prepared):
    split = client_holdout(prepared).toPandas()
    sides = split.groupby("client_id")["split"].nunique()
    assert (sides == 1).all()
    assert set(split["scheme"]) == {"client_holdout"}
    n = split["client_id"].nunique()
    assert split[split["split"] == "test"]["client_id"].nunique() == max(1, round(0.2 * n))
    again = client_holdout(prepared).toPandas()
    assert split.sort_values("content_id")["split"].tolist() == again.sort_values("content_id")["split"].tolist()


def test_stratified_split_has_exact_quotas(prepared):
    split = stratified_split(prepared, "is_declining_label", "content_id", 0.25).toPandas()
    for _, part in split.groupby("is_declining_label"):
        assert (part["split"] == "test").sum() == round(0.25 * len(part))


def test_client_folds_are_balanced(prepared):
    folds = client_folds(prepared, 5).toPandas()
    assert (folds.groupby("client_id")["fold"].nunique() == 1).all()
    per_fold = folds.groupby("fold")["client_id"].nunique()
    assert per_fold.max() - per_fold.min() <= 1


@pytest.mark.parametrize("fit", [ML.fit_logistic, ML.fit_tree, ML.fit_forest])
def test_probabilities_are_valid_and_consistent(spark, modelling, fit):
    rows, enc = modelling
    model = fit(rows.where(F.col("split") == "train"), enc)
    scored = model.score(rows)
    # A copy of every row under another id must get the same probability.
    twins = model.score(rows.withColumn("content_id", F.concat(F.lit("twin-"), "content_id")))
    joined = (scored.select("content_id", "probability")
              .join(twins.select(F.expr("substring(content_id, 6)").alias("content_id"),
                                 F.col("probability").alias("twin")), "content_id"))
    stats = joined.agg(F.min("probability"), F.max("probability"),
                       F.max(F.abs(F.col("probability") - F.col("twin")))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] < 1e-12
    assert joined.count() == rows.count()


def test_tree_is_small_and_importances_sum_to_one(modelling):
    rows, enc = modelling
    model = ML.fit_tree(rows.where(F.col("split") == "train"), enc)
    assert model.score(rows).select("probability").distinct().count() <= 32
    assert abs(sum(v for _, v in model.importances()) - 1.0) < 1e-9


def test_planted_leak_is_found(spark, prepared):
    out = {(r["variant"], r["suspect"]): r for r in P.leakage_ablation(spark, data_root("sf0.01")).collect()}
    leaky, clean = out[("with_suspect", "trend_pct")], out[("clean", "trend_pct")]
    assert leaky["roc_auc"] > 0.95 and leaky["roc_auc"] > clean["roc_auc"]


def test_readable_leaves_partition_pages_and_match_predictions(spark, root, prepared):
    rules = P.readable_tree_rules(spark, root).toPandas()
    n = prepared.count()
    for _, part in rules.groupby("model"):
        assert part["rows"].sum() == n
    features, depth = P.READABLE_FEATURES["depth2"]
    model = P.readable_tree(prepared, features, depth)
    leaves = ML.tree_leaves(model.model)
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    enc = ML.Encoding(ML.FeatureSpec(tuple(features), ()), {})
    scored = model.score(ML.encode(prepared, enc)).withColumn("leaf", ML.leaf_index(leaves, values))
    by_leaf = {leaf.leaf_id: leaf.prediction for leaf in leaves}
    for r in scored.select("leaf", "probability").distinct().collect():
        assert abs(by_leaf[r["leaf"]] - r["probability"]) < 1e-9


def test_comparison_metrics_cover_every_scorer(spark, root, modelling):
    rows, enc = modelling
    from contentscope.plans.snapshot import baseline_queue_of
    scored = P.holdout_scores(rows, enc, baseline_queue_of(spark, root))
    metrics = P.comparison_metrics(scored).toPandas()
    assert set(metrics["scorer"]) == {"logistic_regression", "decision_tree", "random_forest", "baseline"}
    assert len(metrics) == 4 * 10
    assert metrics[metrics["metric"] == "roc_auc"].set_index("scorer")["value"]["logistic_regression"] > 0.5


def test_metrics_of_a_small_ranking(spark):
    """Labels by descending score: 1, 0, 1, 0, with the last two scores equal."""
    df = spark.createDataFrame([("a", 1, 0.9), ("b", 0, 0.7), ("c", 1, 0.4), ("d", 0, 0.4)], "content_id string, y int, s double")
    found = {r["metric"]: r["value"] for r in M.scorer_metrics(df, "y", "s", "x").collect()}
    assert found["roc_auc"] == pytest.approx((2 + 0.5) / 4)
    assert found["average_precision"] == pytest.approx((1 + 2 / 4) / 2)
    assert found["precision_at_20"] == 0.5
    assert (found["accuracy"], found["precision"], found["recall"]) == (0.5, 0.5, 0.5)


def test_best_model_is_decided_by_metric_then_by_name(spark):
    def best(**values):
        rows = [(name, metric, v) for name, vs in values.items()
                for metric, v in zip(("precision_at_50", "average_precision", "roc_auc"), vs)]
        return P.pick_best(spark.createDataFrame(rows, "scorer string, metric string, value double")).first()[0]
    assert best(logistic_regression=(.5, .9, .9), decision_tree=(.6, .1, .1), baseline=(1., 1., 1.)) == "decision_tree"
    assert best(random_forest=(.5, .4, .9), decision_tree=(.5, .5, .1)) == "decision_tree"
    assert best(random_forest=(.5, .5, .5), logistic_regression=(.5, .5, .5)) == "logistic_regression"


def test_fits_do_not_depend_on_how_rows_are_stored(spark, modelling):
    rows, enc = modelling
    train = rows.where(F.col("split") == "train")
    found = [{r["content_id"]: r["probability"] for r in ML.fit_forest(train.repartition(n, F.rand(n)), enc, trees=20)
              .score(rows).collect()} for n in (2, 7)]
    assert found[0] == pytest.approx(found[1], abs=1e-12)


def test_verdict_rules():
    assert verdict([1.0, 2.0, 3.0], 1, 0.05) == "CONFIRMED"
    assert verdict([3.0, 2.0, 1.0], 1, 0.05) == "OPPOSITE"
    assert verdict([1.0, 1.01, 1.0], 1, 0.05) == "FALSE"
    assert verdict([1.0, 2.0, 1.0], 1, 0.05) == "MIXED"


def test_signal_verdicts_respect_sample_floor(spark):
    rows = [("a", float(i)) for i in range(60)] + [("b", float(100 + i)) for i in range(60)] + [("c", 0.0)] * 10
    df = spark.createDataFrame(rows, "bucket string, metric double")
    out = signal_verdicts(df, [Claim("grows", "bucket", ("a", "b", "c"), "metric", "median", 1)]).toPandas()
    assert out["verdict"].unique().tolist() == ["CONFIRMED"]
    assert out.set_index("bucket")["counted"].to_dict() == {"a": True, "b": True, "c": False}


def test_signal_verdicts_list_every_bucket(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("never", 5.0), (None, 1.0)] * 50, "bucket string, metric double")
    out = signal_verdicts(df, [Claim("falls", "bucket", ("a", "b"), "metric", "median", -1)]).collect()
    assert sum(r["rows"] for r in out) == df.count()
    assert {r["bucket"] for r in out if r["counted"]} == {"a", "b"}
    assert {(r["verdict"], r["effect_size"]) for r in out} == {("CONFIRMED", -1.0)}


def test_stratified_split_with_null_labels(spark):
    df = spark.createDataFrame([(str(i), None if i < 10 else i % 2) for i in range(110)], "k string, y int")
    counts = {(r["y"], r["split"]): r["count"] for r in stratified_split(df, "y", "k").groupBy("y", "split").count().collect()}
    assert [counts[y, "test"] for y in (None, 0, 1)] == [2, 10, 10]


def test_encoding_takes_any_number_of_levels(spark):
    rows = spark.range(12_000).select(F.col("id").cast("string").alias("main_intent"), F.lit(2).alias("cpc"))
    enc = ML.fit_encoding(rows)
    assert len(enc.names) == 12_001
    one = ML.encode(rows.where("main_intent = '77'"), enc).first()["features"]
    assert len(one) == 12_001 and one[0] == 2 and sum(one) == 3 and one[enc.names.index("main_intent_77")] == 1


def test_scaler_centres_and_scales_by_the_population(spark):
    rows = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    scaler = ML.fit_scaler(rows)
    assert scaler.means == (2.0, 5.0) and scaler.sds == (1.0, 0.0)
    assert [r[0] for r in rows.select(scaler.apply(F.col("features"))).collect()] == [[-1.0, 0.0], [1.0, 0.0]]


def test_deep_forest_is_grown_in_groups_and_every_tree_votes(spark):
    rows = spark.range(400).select(F.col("id").cast("double").alias("x"), (F.col("id") * 7 % 10).cast("double").alias("y"),
                                   (F.col("id") % 3 == 0).cast("int").alias("label"))
    model = ML.fit_unweighted_forest(rows, ["x", "y"], "label", trees=30)
    assert [forest.getNumTrees for forest in model.model] == [25, 5]
    scored = model.score(ML.encode(rows, model.enc)).toPandas()
    trees = [tree for forest in model.model for tree in forest.trees]
    votes = [[tree.predictProbability(v)[1] for tree in trees] for v in map(Vectors.dense, scored[["x", "y"]].values[:20])]
    assert scored["probability"].head(20).tolist() == pytest.approx([sum(v) / 30 for v in votes])


def test_forest_grows_the_same_trees_without_searching_each_row_from_the_root(spark, monkeypatch):
    rows = spark.range(1000).select(*[(F.col("id") * p % 97).cast("double").alias(f"x{p}") for p in (3, 5, 7, 11)],
                                    (F.col("id") * 3 % 97 > F.col("id") * 5 % 89).cast("int").alias("label"))
    enc = ML.Encoding(ML.FeatureSpec(("x3", "x5", "x7", "x11"), ()), {})
    grown = ML.fit_forest(rows, enc, "label", trees=10).model
    assert grown.getCacheNodeIds() and grown.getMaxMemoryInMB() == ML.FOREST_STATISTICS_MB < 256
    monkeypatch.setattr(ML, "RandomForestRegressor", lambda **params: RandomForestRegressor(
        **params | {"cacheNodeIds": False, "maxMemoryInMB": 256}))
    plain = ML.fit_forest(rows, enc, "label", trees=10).model
    assert grown.totalNumNodes > 100
    assert [t.toDebugString.split("\n", 1)[1] for t in grown.trees] == [t.toDebugString.split("\n", 1)[1] for t in plain.trees]
