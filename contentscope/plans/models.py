"""Model jobs: feature vectors, decline classifiers, their comparison and explanations.

All fits read the prepared pages, encoded once per job (category levels from
all prepared pages) and split by the client-aware holdout. Training tables are
persisted for the iterative fits and released after them. Results that the
pipeline keeps (predictions, run metrics, importances) are written under the
session's checkpoint folder and read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentscope.operators import metrics as M
from contentscope.operators import models as ML
from contentscope.operators.ordering import asc, desc, exact_quantiles, global_row_number, grouped_quantiles
from contentscope.operators.resampling import difference_intervals
from contentscope.operators.scoring import (
    CONFIDENCE_LEVELS, CONTEXT_COLUMNS, FINAL_ACTIONS, FINAL_QUEUE_COLUMNS, blend_rules)
from contentscope.operators.signals import standardize, value_counts
from contentscope.operators.warehouse import PAGE_KEYS, forward_window_labels
from contentscope.plans import warehouse as warehouse_plans
from contentscope.operators.splits import client_folds, client_holdout, stratified_split
from contentscope.plans.snapshot import baseline_queue_of, prepared_pages
from contentscope.session import new_work_path
from contentscope.sources.sinks import store_and_reload, write_metrics, write_ordered_csv, write_table
from contentscope.sources.warehouse import latest_report_date, read_daily

LABEL = ML.LABEL


def modelling_rows(spark: SparkSession, root: str) -> tuple[DataFrame, ML.Encoding]:
    """Prepared pages with their feature array and client-aware split, persisted, and the encoding."""
    prepared = prepared_pages(spark, root)
    enc = ML.fit_encoding(prepared)
    rows = ML.encode(client_holdout(prepared), enc).persist()
    return rows, enc


def feature_matrix_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Each prepared page as the numeric feature vector the decline models use."""
    prepared = prepared_pages(spark, root)
    enc = ML.fit_encoding(prepared)
    return ML.encode(prepared, enc).select("content_id", ML.FEATURES)


def _single_model(spark: SparkSession, root: str, fit) -> DataFrame:
    rows, enc = modelling_rows(spark, root)
    model = fit(rows.where(F.col("split") == "train"), enc)
    return model.score(rows).select("content_id", "split", "probability")


def logistic_decline_model(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced L2 logistic regression fitted on the training clients; every page scored."""
    return _single_model(spark, root, ML.fit_logistic)


def decision_tree_model(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced depth-5 tree (leaves of at least 50 rows); every page scored."""
    return _single_model(spark, root, ML.fit_tree)


def random_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced 200-tree forest (depth 10, leaves of at least 25 rows); every page scored."""
    return _single_model(spark, root, ML.fit_forest)


def boosted_decline_model(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted shallow trees as an extra decline candidate; every page scored."""
    return _single_model(spark, root, ML.fit_boosted)


# Comparison and selection ----------------------------------------------------------------------


def holdout_scores(rows: DataFrame, enc: ML.Encoding, baseline: DataFrame,
                   names: Sequence[str] = ML.MODEL_NAMES,
                   fitted: Sequence[ML.FittedModel] | None = None) -> DataFrame:
    """Test rows with the label, each model's probability (fitted on train rows) and the baseline score."""
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test").select("content_id", LABEL, ML.FEATURES)
    if fitted is None:
        fitted = ML.in_parallel([lambda name=name: ML.fit_named(name, train, enc) for name in names])
    for name, model in zip(names, fitted):
        test = model.score(test, f"prob_{name}")
    base = baseline.select("content_id", "baseline_refresh_score")
    return test.drop(ML.FEATURES).join(base, "content_id", "left").withColumn(
        "baseline_refresh_score", F.coalesce(F.col("baseline_refresh_score"), F.lit(0.0))).persist()


def comparison_metrics(scored: DataFrame, names: Sequence[str] = ML.MODEL_NAMES) -> DataFrame:
    """Every ranking and threshold metric per scorer, plus precision@50 lift over the baseline."""
    scorers = {name: f"prob_{name}" for name in names}
    scorers["baseline"] = "baseline_refresh_score"
    long = scored.select("content_id", LABEL, F.explode(F.array(*[
        F.struct(F.lit(n).alias("scorer"), F.col(c).cast("double").alias("score")) for n, c in scorers.items()
    ])).alias("s")).select("s.scorer", "content_id", LABEL, "s.score")
    out = M.grouped_scorer_metrics(long, "scorer", LABEL, "score").persist()
    p50 = {r["scorer"]: r["value"] for r in out.where(F.col("metric") == "precision_at_50").collect()}
    base = p50.get("baseline") or 0.0
    lift = out.sparkSession.createDataFrame(
        [(s, "precision_at_50_lift", (v / base) if base else None) for s, v in sorted(p50.items())],
        "scorer string, metric string, value double")
    return out.unionByName(lift)


def pick_best(metrics: DataFrame, names: Sequence[str] = ML.MODEL_NAMES) -> DataFrame:
    """The model with the highest (precision@50, average precision, AUC); ties go to the earlier name."""
    wide = (metrics.where(F.col("scorer").isin(*names))
            .groupBy("scorer")
            .agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m)
                   for m in ("precision_at_50", "average_precision", "roc_auc")]))
    preference = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("scorer"))
    best = wide.orderBy(F.col("precision_at_50").desc(), F.col("average_precision").desc(),
                        F.col("roc_auc").desc(), preference.asc()).limit(1)
    return best.select(F.col("scorer").alias("best_model_name"), "precision_at_50", "average_precision",
                       "roc_auc")


def model_comparison_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The three models and the rule baseline on the same held-out rows; written as a metrics table."""
    rows, enc = modelling_rows(spark, root)
    metrics = comparison_metrics(holdout_scores(rows, enc, baseline_queue_of(spark, root)))
    path = new_work_path(spark, "model_comparison_metrics")
    write_metrics(metrics.withColumnRenamed("scorer", "model"), path)
    return metrics.select("scorer", "metric", "value")


def best_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """The best decline model by holdout precision@50, then average precision, then AUC."""
    rows, enc = modelling_rows(spark, root)
    return pick_best(comparison_metrics(holdout_scores(rows, enc, baseline_queue_of(spark, root))))


def worst_model_errors(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Held-out pages on which the best model is most confidently wrong, ``top`` per content type and kind of error."""
    rows, enc = modelling_rows(spark, root)
    scored = holdout_scores(rows, enc, baseline_queue_of(spark, root))
    chosen = pick_best(comparison_metrics(scored)).first()
    best = chosen["best_model_name"] if chosen is not None else ML.MODEL_NAMES[0]
    said = F.col("probability") >= 0.5
    kind = F.when(said & (F.col(LABEL) == 0), "false_positive").when(~said & (F.col(LABEL) == 1), "false_negative")
    wrong = (scored.select("content_id", F.col(f"prob_{best}").alias("probability"))
             .join(prepared_pages(spark, root), "content_id").withColumn("error_kind", kind).where("error_kind is not null"))
    order = Window.partitionBy("content_type", "error_kind").orderBy(
        F.abs(F.col(LABEL) - F.col("probability")).desc(), "content_id")
    return (wrong.withColumn("error_rank", F.row_number().over(order)).where(F.col("error_rank") <= top)
            .select("content_type", "error_kind", "error_rank", "content_id", "client_id", LABEL, "probability",
                    "impressions_90d", "avg_position", "content_age_days", "days_since_last_update", "trend_pct"))


def refit_all(rows: DataFrame, enc: ML.Encoding, names: Sequence[str] = ML.MODEL_NAMES) -> list[ML.FittedModel]:
    return ML.in_parallel([lambda name=name: ML.fit_named(name, rows, enc) for name in names])


def top_importances(models: Sequence[ML.FittedModel], top: int = 25) -> list[tuple[str, int, str, float]]:
    """Per model, the ``top`` largest importances, descending, ties by feature name."""
    out = []
    for m in models:
        ranked = sorted(m.importances(), key=lambda fv: (-fv[1], fv[0]))[:top]
        out += [(m.name, i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return out


IMPORTANCE_SCHEMA = "model string, rank int, feature string, importance double"


def feature_importance_top(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 features of each decline model refitted on all prepared pages."""
    rows, enc = modelling_rows(spark, root)
    return spark.createDataFrame(top_importances(refit_all(rows, enc)), IMPORTANCE_SCHEMA)


PREDICTION_COLUMNS = ("content_id", "client_id", LABEL, "split", "prob_logistic_regression", "prob_decision_tree",
                      "prob_random_forest", "best_model_name", "best_model_probability")


def decline_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Holdout comparison, best-model choice, refits on all rows and every page's probabilities.

    Writes the predictions, the holdout metrics and the feature importances
    and returns the stored predictions.
    """
    rows, enc = modelling_rows(spark, root)
    train = rows.where(F.col("split") == "train")
    names = ML.MODEL_NAMES
    # Holdout fits and refits on all rows are independent: submit all six together.
    fits = ML.in_parallel([lambda name=name: ML.fit_named(name, train, enc) for name in names]
                          + [lambda name=name: ML.fit_named(name, rows, enc) for name in names],
                          parallelism=2 * len(names))
    held, models = fits[:len(names)], fits[len(names):]
    metrics = comparison_metrics(holdout_scores(rows, enc, baseline_queue_of(spark, root), names, held))
    write_metrics(metrics.withColumnRenamed("scorer", "model"), new_work_path(spark, "decline_model_metrics"))
    chosen = pick_best(metrics).first()
    # No held-out rows means no evidence: the first preference stands, as in a full tie.
    best = chosen["best_model_name"] if chosen is not None else ML.MODEL_NAMES[0]
    write_table(spark.createDataFrame(top_importances(models), IMPORTANCE_SCHEMA),
                new_work_path(spark, "decline_model_importances"))
    scored = rows
    for m in models:
        scored = m.score(scored, f"prob_{m.name}")
    out = scored.select("content_id", "client_id", F.col(LABEL).cast("int").alias(LABEL), "split",
                        "prob_logistic_regression", "prob_decision_tree", "prob_random_forest",
                        F.lit(best).alias("best_model_name"), F.col(f"prob_{best}").alias("best_model_probability"))
    return store_and_reload(spark, out, new_work_path(spark, "decline_predictions"))


def decline_model_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Train three decline classifiers on a client-aware holdout, pick the best, score every page."""
    return decline_predictions(spark, root).select(*PREDICTION_COLUMNS)


# Readable trees and leakage -------------------------------------------------------------------

READABLE_FEATURES = {
    "depth2": (("content_age_days", "days_since_last_update", "impressions_90d", "avg_position", "ctr",
                "word_count"), 2),
    "depth3": (("content_age_days", "days_since_last_update", "engagement_rate", "avg_position", "ctr",
                "word_count"), 3),
}


def readable_tree(rows: DataFrame, features: Sequence[str], depth: int) -> ML.FittedModel:
    enc = ML.Encoding(ML.FeatureSpec(tuple(features), ()), {})
    return ML.fit_tree(ML.encode(rows, enc), enc, depth=depth, min_leaf=1)


def readable_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """Shallow balanced trees, each leaf as a plain rule with its rows and positive rate."""
    prepared = prepared_pages(spark, root)
    parts = []
    for name, (features, depth) in READABLE_FEATURES.items():
        model = readable_tree(prepared, features, depth)
        leaves = ML.tree_leaves(model.model)
        rules = spark.createDataFrame([(name, leaf.leaf_id, leaf.rule(features)) for leaf in leaves],
                                      "model string, leaf_id int, rule string")
        values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
        stats = (prepared.select(ML.leaf_index(leaves, values).alias("leaf_id"), F.col(LABEL))
                 .groupBy("leaf_id").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                         F.avg(F.col(LABEL).cast("double")).alias("positive_rate")))
        parts.append(rules.join(stats, "leaf_id", "left").select(
            "model", "leaf_id", "rule", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            "positive_rate"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leakage_ablation(spark: SparkSession, root: str,
                     suspects: Sequence[str] = ("impressions_last_30d", "trend_pct")) -> DataFrame:
    """The depth-3 readable tree with and without a label-encoding column, scored on held-out clients."""
    rows = client_holdout(prepared_pages(spark, root)).persist()
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    features, depth = READABLE_FEATURES["depth3"]
    out = []
    clean = _holdout_quality(readable_tree(train, features, depth), test, features)
    for suspect in suspects:
        leaky = list(features) + [suspect]
        out.append(("clean", suspect) + clean)
        out.append(("with_suspect", suspect) + _holdout_quality(readable_tree(train, leaky, depth), test, leaky))
    return spark.createDataFrame(out, "variant string, suspect string, precision_at_50 double, roc_auc double")


def _holdout_quality(model: ML.FittedModel, test: DataFrame, features: Sequence[str]) -> tuple[float, float]:
    enc = ML.Encoding(ML.FeatureSpec(tuple(features), ()), {})
    scored = model.score(ML.encode(test, enc)).select("content_id", LABEL, "probability")
    p50 = M.precision_at_k(scored, LABEL, "probability", (50,)).first()["precision"]
    auc = M.roc_auc(scored, LABEL, "probability").first()["roc_auc"]
    return float(p50), float(auc)


# Permutation importance and out-of-fold scores ------------------------------------------------


def permutation_importance(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Drop in holdout AUC of the forest when one input (or one category's dummies) is shuffled.

    All permuted copies of the test rows are built at once: for each input,
    the test rows are matched to donors by joining two distributed row
    numbers (page id order against a seeded hash order), the donor's slice of
    the vector replaces the row's own, and one scoring pass plus one grouped
    AUC covers every input.
    """
    rows, enc = modelling_rows(spark, root)
    model = ML.fit_forest(rows.where(F.col("split") == "train"), enc)
    test = rows.where(F.col("split") == "test").select("content_id", LABEL, ML.FEATURES)
    base_auc = M.roc_auc(model.score(test), LABEL, "probability").first()["roc_auc"]
    blocks = [(name, start, end) for name, start, end in enc.blocks() if end > start]
    by_id = global_row_number(test, [asc("content_id")], "_rid", out_type="long").persist()
    block_table = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(s).alias("_start"), F.lit(e).alias("_end"))
                            for n, s, e in blocks])
    long = by_id.select("content_id", F.explode(block_table).alias("b")).select(
        "content_id", "b.feature", "b._start", "b._end").withColumn(
        "_hash", F.md5(F.concat(F.lit(f"{seed}:"), F.col("feature"), F.lit(":"), F.col("content_id"))))
    ranked = global_row_number(long, [asc("feature"), asc("_hash"), asc("content_id")], "_prank", out_type="long")
    offsets = ranked.groupBy("feature").agg(F.min("_prank").alias("_first"))
    ranked = (ranked.join(offsets, "feature")
              .withColumn("_rid", F.col("_prank") - F.col("_first") + 1))
    donors = by_id.select(F.col("_rid"), F.col(ML.FEATURES).alias("_donor"))
    n_feat = len(enc.names)
    permuted = (ranked.join(donors, "_rid").join(by_id.select("content_id", LABEL, ML.FEATURES), "content_id")
                .withColumn(ML.FEATURES, F.concat(
                    F.slice(ML.FEATURES, F.lit(1), F.col("_start")),
                    F.slice("_donor", F.col("_start") + 1, F.col("_end") - F.col("_start")),
                    F.slice(ML.FEATURES, F.col("_end") + 1, F.lit(n_feat) - F.col("_end")))))
    scored = model.score(permuted.select("feature", LABEL, ML.FEATURES)).drop(ML.FEATURES)
    scored = store_and_reload(spark, scored, new_work_path(spark, "permuted_scores"))  # each copy is scored once
    by_id.unpersist()
    rows.unpersist()
    aucs = M.grouped_roc_auc(scored, "feature", LABEL, "probability")
    out = aucs.select("feature", F.lit(float(base_auc)).alias("base_auc"), F.col("roc_auc").alias("permuted_auc"))
    out = out.withColumn("drop", F.col("base_auc") - F.col("permuted_auc"))
    # One row per model input: the feature list bounds this window.
    w = Window.orderBy(F.col("drop").desc(), F.col("feature").asc())
    return out.select(F.row_number().over(w).alias("rank"), "feature", "base_auc", "permuted_auc", "drop")


def out_of_fold_scores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Every page scored by a forest fitted on the other client folds."""
    prepared = prepared_pages(spark, root)
    enc = ML.fit_encoding(prepared)
    rows = ML.encode(client_folds(prepared, k), enc).persist()
    present = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    if len(present) < 2:
        raise ValueError("out-of-fold scores need pages of at least two clients")

    def fold_scores(fold: int) -> DataFrame:
        model = ML.fit_forest(rows.where(F.col("fold") != fold), enc)
        return model.score(rows.where(F.col("fold") == fold)).select("content_id", "fold", "probability")

    # Every forest keeps its samples and nodes of all rows in memory, so only two grow at a time.
    parts = ML.in_parallel([lambda fold=fold: fold_scores(fold) for fold in present], parallelism=2)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return store_and_reload(spark, out, new_work_path(spark, "out_of_fold_scores"))


def calibrated_decline_probability(spark: SparkSession, root: str) -> DataFrame:
    """Model scores turned into decline probabilities that can be taken at face value.

    Each fold's scores are corrected by the non-decreasing function that fits the
    labels of all other folds best, so no page's own client has a say in it.
    """
    pages = prepared_pages(spark, root).select("content_id", "client_id", LABEL)
    scores = pages.join(out_of_fold_scores(spark, root), "content_id").select(
        "content_id", "client_id", LABEL, "fold", "probability")
    scores = store_and_reload(spark, scores, new_work_path(spark, "scores_to_calibrate"))
    folds = sorted(r["fold"] for r in scores.select("fold").distinct().collect())
    fit = IsotonicRegression(featuresCol="probability", labelCol=LABEL, predictionCol="calibrated_probability").fit
    models = ML.in_parallel([lambda fold=fold: fit(scores.where(F.col("fold") != fold)) for fold in folds])
    return reduce(DataFrame.unionByName, [model.transform(scores.where(F.col("fold") == fold)) for fold, model in zip(folds, models)])


def scores_of_other_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Every page's score by each decline model, fitted on the other client folds, and by the rules: one row for each scorer."""
    prepared = prepared_pages(spark, root)
    enc = ML.fit_encoding(prepared)
    path = new_work_path(spark, "fold_vectors")
    rows = store_and_reload(spark, ML.encode(client_folds(prepared, k), enc).select(
        "content_id", "client_id", LABEL, "fold", ML.FEATURES), path)
    present = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    if len(present) < 2:
        raise ValueError("out-of-fold scores need pages of at least two clients")

    def scored(name: str, fold: int) -> DataFrame:
        model = ML.fit_named(name, rows.where(F.col("fold") != fold), enc)
        return model.score(rows.where(F.col("fold") == fold)).select(
            F.lit(name).alias("scorer"), "content_id", "client_id", F.col(LABEL).alias("label"), F.col("probability").alias("score"))

    parts = ML.in_parallel([lambda name=name, fold=fold: scored(name, fold) for name in ML.MODEL_NAMES for fold in present])
    baseline = baseline_queue_of(spark, root).select("content_id", F.col("baseline_refresh_score").alias("score"))
    rules = rows.join(baseline, "content_id").select(
        F.lit("baseline").alias("scorer"), "content_id", "client_id", F.col(LABEL).alias("label"), "score")
    return store_and_reload(spark, reduce(DataFrame.unionByName, [*parts, rules]), new_work_path(spark, "fold_scores"))


def model_difference_interval(spark: SparkSession, root: str, resamples: int = 1000) -> DataFrame:
    """Whether one decline model ranks pages better than another or than the rules, or only by chance."""
    return difference_intervals(scores_of_other_folds(spark, root), (*ML.MODEL_NAMES, "baseline"), resamples)


# Archetypes -----------------------------------------------------------------------------------

CLUSTER_FEATURES = ("log_impressions_90d", "ctr", "avg_position", "engagement_rate", "days_since_last_update",
                    "word_count")


def behaviour_vectors(prepared: DataFrame) -> DataFrame:
    """Each page's standardized behaviour as ``_vector``, persisted in an order that depends on the pages only."""
    z = standardize(prepared, CLUSTER_FEATURES)
    return ML.fixed_layout(z, F.xxhash64("content_id")).select(
        "content_id", array_to_vector(F.array(*[F.col(f"z_{c}") for c in CLUSTER_FEATURES])).alias("_vector")).persist()


def fit_clusters(vectors: DataFrame, k: int, seed: int = 42, out: str = "_cluster"):
    return KMeans(k=k, seed=seed, featuresCol="_vector", predictionCol=out, maxIter=50).fit(vectors)


def cluster_assignments(spark: SparkSession, root: str, ks: Sequence[int] = range(2, 9),
                        seed: int = 42) -> DataFrame:
    """K-means on standardized behaviour features, k chosen by silhouette, with a 2-D projection."""
    vec = behaviour_vectors(prepared_pages(spark, root))
    evaluator = ClusteringEvaluator(featuresCol="_vector", predictionCol="_cluster")

    def fit_k(k: int):
        model = fit_clusters(vec, k, seed)
        return evaluator.evaluate(model.transform(vec)), k, model

    # Highest silhouette; ties go to the smaller k.
    _, k, model = max(ML.in_parallel([lambda k=k: fit_k(k) for k in ks]), key=lambda r: (r[0], -r[1]))
    pca = PCA(k=2, inputCol="_vector", outputCol="_pcs").fit(vec)
    out = pca.transform(model.transform(vec)).select(
        "content_id", F.lit(k).cast("int").alias("k"), F.col("_cluster").cast("int").alias("cluster"),
        vector_to_array("_pcs")[0].alias("pc1"), vector_to_array("_pcs")[1].alias("pc2"))
    stored = store_and_reload(spark, out, new_work_path(spark, "cluster_archetypes"))
    vec.unpersist()
    return stored


def cluster_archetypes(spark: SparkSession, root: str) -> DataFrame:
    """Behavioural archetypes of pages from k-means, k chosen by silhouette."""
    return cluster_assignments(spark, root)


PROFILE_COLUMNS = ("impressions_90d", "ctr", "avg_position", "engagement_rate", "days_since_last_update",
                   "word_count")


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per archetype: pages, decline rate and exact medians of its typical values."""
    return profiles_of(prepared_pages(spark, root), cluster_assignments(spark, root))


def profiles_of(prepared: DataFrame, clusters: DataFrame) -> DataFrame:
    pages = prepared.join(clusters.select("content_id", "cluster"), "content_id")
    counts = pages.groupBy("cluster").agg(F.count(F.lit(1)).cast("long").alias("pages"),
                                          F.avg(F.col(LABEL).cast("double")).alias("decline_rate"))
    long = pages.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in PROFILE_COLUMNS
    ])).alias("x")).select(F.concat(F.col("cluster").cast("string"), F.lit(":"), F.col("x.column_name")).alias("g"),
                           "cluster", "x.column_name", "x.value")
    medians = grouped_quantiles(long, "g", "value", [0.5])
    keyed = medians.select(F.split("g", ":")[0].cast("int").alias("cluster"),
                           F.split("g", ":")[1].alias("column_name"), F.col("q0").alias("median"))
    wide = keyed.groupBy("cluster").agg(*[F.max(F.when(F.col("column_name") == c, F.col("median")))
                                          .alias(f"median_{c}") for c in PROFILE_COLUMNS])
    return counts.join(wide, "cluster", "left").select("cluster", "pages", "decline_rate",
                                                       *[f"median_{c}" for c in PROFILE_COLUMNS])


#: What to do with the pages of each archetype.
ARCHETYPE_ACTIONS = {"stale_visible": "rewrite", "engagement_problem": "improve", "champion": "protect",
                     "hidden_gem": "improve", "weak_demand": "prune"}


def cluster_stability(vectors: DataFrame, clusters: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """How well each cluster is found again with other seeds: its best overlap in each rerun, averaged."""
    k = clusters.agg(F.max("k")).first()[0]
    names = [f"_rerun_{seed}" for seed in seeds]
    found = vectors
    for model in ML.in_parallel([lambda s=s, n=n: fit_clusters(vectors, k, s, n) for s, n in zip(seeds, names)]):
        found = model.transform(found)
    reruns = F.array(*[F.struct(F.lit(n).alias("rerun"), F.col(n).alias("other")) for n in names])
    both = (found.join(clusters, "content_id").select("cluster", F.inline(reruns))
            .groupBy("rerun", "cluster", "other").agg(F.count(F.lit(1)).alias("shared")))
    either = (F.sum("shared").over(Window.partitionBy("rerun", "cluster"))
              + F.sum("shared").over(Window.partitionBy("rerun", "other")) - F.col("shared"))
    return (both.withColumn("overlap", F.col("shared") / either).groupBy("rerun", "cluster").agg(F.max("overlap").alias("best"))
            .groupBy("cluster").agg(F.avg("best").alias("stability")))


def archetype_playbook(spark: SparkSession, root: str, seeds: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Each page archetype with a name, what to do with its pages and how well reruns find it again."""
    prepared = prepared_pages(spark, root)
    clusters = cluster_assignments(spark, root)
    overall = {c: exact_quantiles(prepared, c, [0.5])[0] for c in ("impressions_90d", "engagement_rate", "ctr")}
    visible = F.col("median_impressions_90d") >= F.lit(overall["impressions_90d"])
    name = (F.when(visible & (F.col("median_days_since_last_update") >= 180), "stale_visible")
            .when(visible & (F.col("median_engagement_rate") < F.lit(overall["engagement_rate"])), "engagement_problem")
            .when(visible, "champion").when(F.col("median_ctr") > F.lit(overall["ctr"]), "hidden_gem").otherwise("weak_demand"))
    actions = F.create_map(*[F.lit(x) for pair in ARCHETYPE_ACTIONS.items() for x in pair])
    return (profiles_of(prepared, clusters).join(cluster_stability(behaviour_vectors(prepared), clusters, seeds), "cluster")
            .withColumn("archetype", name)
            .select("cluster", "pages", "archetype", actions[F.col("archetype")].alias("suggested_action"), "stability"))


# Final queue and the warehouse momentum model ----------------------------------------------------


def final_refresh_queue(spark: SparkSession, root: str) -> DataFrame:
    """Model probability blended with the baseline score into the final ranked review queue.

    Writes the queue in rank order (Parquet and CSV), its headline numbers as
    a metrics table, and the counts of actions, confidence labels and reason
    codes; returns the stored queue.
    """
    queue = baseline_queue_of(spark, root)
    preds = decline_predictions(spark, root).select("content_id", "best_model_name", "best_model_probability")
    context = prepared_pages(spark, root).select("content_id", *CONTEXT_COLUMNS)
    joined = queue.join(preds, "content_id", "left").join(context, "content_id", "left")
    final = blend_rules(joined, "best_model_probability").withColumn(
        "best_model_probability", F.coalesce(F.col("best_model_probability").cast("double"), F.lit(0.0)))
    stored = store_and_reload(spark, final.select(*FINAL_QUEUE_COLUMNS), new_work_path(spark, "final_queue"),
                              order=[asc("final_rank")])
    write_ordered_csv(stored, new_work_path(spark, "final_queue_csv"), FINAL_QUEUE_COLUMNS, [asc("final_rank")])
    write_metrics(queue_headline(stored), new_work_path(spark, "final_queue_summary"))
    write_table(queue_counts(stored), new_work_path(spark, "final_queue_counts"))
    return stored


def queue_headline(queue: DataFrame) -> DataFrame:
    """Rows, positive rate, p80 / p50 / top score and the high-confidence count as metrics rows."""
    p80, p50 = exact_quantiles(queue, "final_refresh_score", [0.8, 0.5])
    row = queue.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(LABEL).cast("double")).alias("positive_rate"),
                    F.max("final_refresh_score").alias("top_score"),
                    F.count_if(F.col("confidence") == "high").alias("high_confidence")).first()
    values = [("rows", row["rows"]), ("positive_rate", row["positive_rate"]), ("p80_score", p80),
              ("p50_score", p50), ("top_score", row["top_score"]), ("high_confidence", row["high_confidence"])]
    return queue.sparkSession.createDataFrame(
        [("final_queue", k, float(v) if v is not None else None) for k, v in values],
        "model string, metric string, value double")


def queue_counts(queue: DataFrame) -> DataFrame:
    """Counts of actions, confidence labels and individual reason codes of a final queue."""
    reasons = queue.select(F.explode(F.split("final_reason_codes", r"\|")).alias("reason"))
    return (value_counts(queue, "suggested_action", "suggested_action", FINAL_ACTIONS)
            .unionByName(value_counts(queue, "confidence", "confidence", CONFIDENCE_LEVELS))
            .unionByName(value_counts(reasons, "reason", "reason_code")))


MOMENTUM_FEATURES = ("imp_prev30", "visible_queries", "rare_share", "anon_share", "top_query_share")


def momentum_decline_model(spark: SparkSession, root: str, test_frac: float = 0.25,
                           fit_rows: int = 200_000) -> DataFrame:
    """30-day decline from prior impressions and query mix: a deep forest and its per-class quality.

    Its trees grow with the rows they are fitted on, so at most ``fit_rows``
    training rows are used, chosen by a hash of their ids. All test rows are scored.
    """
    table = warehouse_plans.momentum_training_table(spark, root).withColumn(
        "_key", F.concat_ws(":", "client_hash_id", "content_hash_id"))
    split = stratified_split(table, "is_declining", "_key", test_frac).persist()
    train = split.where(F.col("split") == "train").orderBy(F.xxhash64("_key"), "_key").limit(fit_rows)
    model = ML.fit_unweighted_forest(train, MOMENTUM_FEATURES, "is_declining")
    test = ML.encode(split.where(F.col("split") == "test"), model.enc)
    scored = model.score(test).persist()
    report = M.class_report(scored, "is_declining", F.col("probability") > F.lit(0.5))
    rate = M.base_rate(scored, "is_declining").select(
        F.lit("base_rate").alias("row_label"), F.col("positive_rate").alias("precision"),
        F.col("majority_accuracy").alias("recall"), F.lit(None).cast("double").alias("f1"),
        F.col("rows").cast("long").alias("support"))
    return report.unionByName(rate)


FORWARD_FEATURES = ("imp_back90", "clk_back90", "imp_prior30", "imp_recent30", "recent_ratio", "click_rate")
FORWARD_METRICS = ("precision_at_20", "precision_at_50", "precision_at_100", "average_precision", "roc_auc")


FORWARD_ENCODING = ML.Encoding(ML.FeatureSpec(FORWARD_FEATURES, ()), {})


def with_forward_features(rows: DataFrame, min_recent: int) -> DataFrame:
    """Pages with enough recent impressions, and the features that the forward model sees."""
    return rows.where(F.col("imp_recent30") >= min_recent).withColumns({
        "recent_ratio": F.col("imp_recent30") / (F.col("imp_prior30") + 1),
        "click_rate": F.col("clk_back90") / (F.col("imp_back90") + 1),
        "page": F.concat_ws("\u0001", *PAGE_KEYS)})


def forward_probability(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the chance of decline learned from ``train``; 0 if there is nothing to learn from."""
    rows = ML.encode(rows, FORWARD_ENCODING)
    if train.isEmpty():
        return rows.withColumn("probability", F.lit(0.0))
    # Unweighted sums of labels are whole numbers, so the trees don't depend on the order of adding.
    return ML.fit_forest(train, FORWARD_ENCODING, "is_declining", trees=100, depth=6, weighted=False).score(rows)


def forward_decline_model(spark: SparkSession, root: str, min_recent: int = 100) -> DataFrame:
    """A decline model trained on past cutoffs and tested on the latest, against a simple rule and the base rate."""
    rows = warehouse_plans.forward_window_labels(spark, root)
    split = warehouse_plans.time_split_cutoffs(spark, root)
    rows = with_forward_features(rows.join(split, [*PAGE_KEYS, "cutoff_date"]), min_recent).persist()
    train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
    n_train, n_test = train.count(), test.count()
    test = forward_probability(train, test)
    long = test.select("page", "is_declining", F.explode(F.array(
        F.struct(F.lit("model").alias("scorer"), F.col("probability").alias("score")),
        F.struct(F.lit("rule").alias("scorer"), (F.col("imp_prior30") / F.col("imp_recent30")).alias("score")),
    )).alias("s")).select("page", "is_declining", "s.*")
    found = {}
    if n_test:
        found = {(r["scorer"], r["metric"]): r["value"] for r in M.grouped_scorer_metrics(
            long, "scorer", "is_declining", "score", tie="page").collect()}
    rate = float(test.agg(F.avg("is_declining")).first()[0] or 0)
    rows.unpersist()
    return spark.createDataFrame(
        [(m, float(found.get(("model", m), 0)), float(found.get(("rule", m), 0)), rate, n_train, n_test) for m in FORWARD_METRICS],
        "metric string, model_value double, rule_value double, base_rate double, train_rows long, test_rows long")


def future_risk_queue(spark: SparkSession, root: str, min_recent: int = 100) -> DataFrame:
    """Today's visible pages ranked by the predicted chance that their impressions fall over the next 30 days.

    The model learns from all labelled cutoffs. Its quality on the latest of
    them, when it has learned from earlier ones only, is written as a metrics table.
    """
    checked = forward_decline_model(spark, root, min_recent)
    write_metrics(checked.select(F.lit("forward_decline").alias("model"), "metric", F.col("model_value").alias("value")),
                  new_work_path(spark, "future_risk_metrics"))
    labelled = with_forward_features(warehouse_plans.forward_window_labels(spark, root), min_recent).persist()
    daily = read_daily(spark, root)
    end = latest_report_date(daily)
    today = with_forward_features(forward_window_labels(daily, end, [end], ahead=0), min_recent)
    ranked = global_row_number(forward_probability(labelled, today).withColumnRenamed("probability", "decline_probability"),
                               [desc("decline_probability"), desc("imp_recent30"), *map(asc, PAGE_KEYS)], "risk_rank",
                               out_type="long")
    queue = ranked.select("risk_rank", *PAGE_KEYS, "decline_probability", "imp_back90", "clk_back90", "imp_prior30",
                          "imp_recent30")
    stored = store_and_reload(spark, queue, new_work_path(spark, "future_risk_queue"), order=[asc("risk_rank")])
    labelled.unpersist()
    return stored


def out_of_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Ranking and threshold metrics of the out-of-fold forest scores, per client fold and over all pages."""
    scores = out_of_fold_scores(spark, root)
    labels = prepared_pages(spark, root).select("content_id", LABEL)
    scored = scores.join(labels, "content_id")
    long = scored.select(F.col("fold").cast("string").alias("scope"), "content_id", LABEL, "probability").unionByName(
        scored.select(F.lit("all").alias("scope"), "content_id", LABEL, "probability"))
    return M.grouped_scorer_metrics(long, "scope", LABEL, "probability")
