"""Decline models on Spark ML: encoding, class balance, fits, scores and explanations.

Pages become one numeric vector: the model numerics, then one 0/1 entry per
level of each category column (levels in ascending code-point order, none
dropped). A vector has a place for every level, so the level lists are known
to the driver; the vectors themselves are built by column expressions.

Class balance is a weight column, n / (2 * class rows), taken from the rows
being fitted. Trees are regression trees on the 0/1 label, so a leaf's value
is its class-weighted positive share, which is the decline probability (a
classification tree would merge sibling leaves of the same majority class and
lose that ranking detail). The logistic model is fitted on standardized
features with an L2 penalty equivalent to inverse strength C = 1 on the
weighted log-loss: regParam = 1 / (C * sum of weights).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier, LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentscope.operators.signals import MODEL_CATEGORIES, MODEL_NUMERICS

LABEL = "is_declining_label"
WEIGHT = "_class_weight"
FEATURES = "features"
VECTOR = "_vector"

MODEL_NAMES = ("logistic_regression", "decision_tree", "random_forest")


@dataclass(frozen=True)
class FeatureSpec:
    """Model inputs: numerics, then one-hot encoded categories."""

    numerics: tuple[str, ...] = MODEL_NUMERICS
    categories: tuple[str, ...] = MODEL_CATEGORIES


@dataclass(frozen=True)
class Encoding:
    """A feature spec with the category levels it was fitted on."""

    spec: FeatureSpec
    levels: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        out = list(self.spec.numerics)
        for c in self.spec.categories:
            out += [f"{c}_{level}" for level in self.levels.get(c, ())]
        return out

    def blocks(self) -> list[tuple[str, int, int]]:
        """Each original input with its [start, end) slice of the vector."""
        out, pos = [], 0
        for c in self.spec.numerics:
            out.append((c, pos, pos + 1))
            pos += 1
        for c in self.spec.categories:
            n = len(self.levels.get(c, ()))
            out.append((c, pos, pos + n))
            pos += n
        return out


def fit_encoding(df: DataFrame, spec: FeatureSpec = FeatureSpec()) -> Encoding:
    """Each category column's sorted distinct levels, however many there are."""
    levels: dict[str, tuple[str, ...]] = {}
    present = [c for c in spec.categories if c in df.columns]
    if present:
        found = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in present]))
        ).where(F.col("v").isNotNull()).distinct().collect()
        for c in present:
            levels[c] = tuple(sorted((r["v"] for r in found if r["c"] == c), key=lambda v: v.encode("utf-8")))
    spec = FeatureSpec(tuple(c for c in spec.numerics if c in df.columns), tuple(present))
    return Encoding(spec, levels)


def feature_array(enc: Encoding) -> Column:
    """The encoded feature vector as ``array<double>``; absent numerics are 0."""
    parts = [F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in enc.spec.numerics]).cast("array<double>")]
    for c in enc.spec.categories:
        value = F.col(c)
        if levels := enc.levels.get(c):
            parts.append(F.transform(F.lit(list(levels)), lambda level: (value == level).cast("double")))
    return F.concat(*parts)


def encode(df: DataFrame, enc: Encoding) -> DataFrame:
    return df.withColumn(FEATURES, feature_array(enc))


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and population deviations; a zero deviation maps the feature to 0."""

    means: tuple[float, ...]
    sds: tuple[float, ...]

    def apply(self, features: Column) -> Column:
        centred = F.zip_with(features, F.lit(list(self.means)), lambda x, mean: x - mean)
        return F.zip_with(centred, F.lit(list(self.sds)), lambda x, sd: F.when(sd == 0, 0.0).otherwise(F.try_divide(x, sd)))


def fit_scaler(df: DataFrame) -> Scaler:
    stats = Summarizer.metrics("count", "mean", "variance").summary(array_to_vector(F.col(FEATURES)))
    n, means, variances = df.select(stats.alias("s")).select("s.*").first()
    to_population = (n - 1) / n if n else 0.0
    return Scaler(tuple(map(float, means)), tuple(math.sqrt(v * to_population) for v in variances))


def with_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights n / (2 * class rows), from the rows of ``df``."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    expr = F.lit(1.0)
    for value, rows in counts.items():
        if value is not None:
            expr = F.when(F.col(label) == F.lit(value), F.lit(n / (2.0 * rows))).otherwise(expr)
    return df.withColumn(WEIGHT, expr)


@dataclass
class FittedModel:
    """A fitted model with the encoding and scaling it expects."""

    name: str
    model: object
    enc: Encoding
    scaler: Scaler | None = None
    kind: str = "regression"

    def vectors(self, df: DataFrame) -> DataFrame:
        arr = F.col(FEATURES) if self.scaler is None else self.scaler.apply(F.col(FEATURES))
        return df.withColumn(VECTOR, array_to_vector(arr))

    def score(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """Add ``out``, the probability of label 1, to rows that carry ``features``."""
        cols = df.columns
        if self.kind == "forests":  # each tree has one vote, whichever forest it stands in
            scored = reduce(lambda rows, forest: forest.transform(rows), self.model, self.vectors(df))
            votes = [vector_to_array(F.col(m.getProbabilityCol()))[1] * m.getNumTrees for m in self.model]
            return scored.select(*cols, (sum(votes) / sum(m.getNumTrees for m in self.model)).alias(out))
        scored = self.model.transform(self.vectors(df))
        if self.kind == "regression":
            p = F.least(F.greatest(F.col("_prediction"), F.lit(0.0)), F.lit(1.0))
        else:
            p = vector_to_array(F.col("_probability"))[1]
        return scored.select(*cols, p.alias(out))

    def importances(self) -> list[tuple[str, float]]:
        """Each feature's weight: impurity gains of trees, absolute coefficients of a linear model."""
        model = self.model
        values = model.coefficients if isinstance(model, LogisticRegressionModel) else model.featureImportances
        return [(name, abs(float(v))) for name, v in zip(self.enc.names, values.toArray())]


def _prepare_fit(train: DataFrame, enc: Encoding, scaled: bool, weighted: bool,
                 label: str, min_partitions: int = 1) -> tuple[DataFrame, Scaler | None]:
    rows = train if FEATURES in train.columns else encode(train, enc)
    scaler = fit_scaler(rows) if scaled else None
    if weighted:
        rows = with_class_weights(rows, label)
    arr = F.col(FEATURES) if scaler is None else scaler.apply(F.col(FEATURES))
    rows = fixed_layout(rows, F.xxhash64(FEATURES, label), min_partitions=min_partitions)
    return rows.select(F.col(label).cast("double").alias("_label"), array_to_vector(arr).alias(VECTOR),
                       *([F.col(WEIGHT)] if weighted else [])).persist(), scaler


#: Training rows per partition: iterative fits run one job per iteration, so
#: partitions far smaller than this only add per-task overhead.
FIT_ROWS_PER_PARTITION = 250_000


#: Forests draw their samples partition by partition, and work on as many at once.
FOREST_PARTITIONS = 16

#: Split statistics that a forest's task holds in one pass over its rows. Wide
#: levels take several passes, each over some of the trees: rows fall on nodes at
#: random, which is slow once the statistics have outgrown the processor's cache.
FOREST_STATISTICS_MB = 64


def fixed_layout(rows: DataFrame, place: Column, rows_per_partition: int = FIT_ROWS_PER_PARTITION,
                 min_partitions: int = 1) -> DataFrame:
    """Rows dealt out and sorted by ``place``, a hash of what they hold.

    Random draws go by a row's partition and place in it. With this layout they
    depend only on the rows, not on the cluster or on how the input was stored.
    """
    parts = max(min_partitions, -(-rows.count() // rows_per_partition))
    return rows.withColumn("_place", place).repartition(parts, "_place").sortWithinPartitions("_place").drop("_place")


def fit_logistic(train: DataFrame, enc: Encoding, label: str = LABEL, c: float = 1.0,
                 max_iter: int = 1000) -> FittedModel:
    """Balanced L2 logistic regression on standardized features (inverse strength ``c``)."""
    rows, scaler = _prepare_fit(train, enc, scaled=True, weighted=True, label=label)
    total_weight = rows.agg(F.sum(WEIGHT)).first()[0] or 1.0
    lr = LogisticRegression(featuresCol=VECTOR, labelCol="_label", weightCol=WEIGHT, maxIter=max_iter,
                            regParam=1.0 / (c * total_weight), elasticNetParam=0.0, standardization=False,
                            tol=1e-6, family="binomial", probabilityCol="_probability",
                            rawPredictionCol="_raw", predictionCol="_prediction")
    model = lr.fit(rows)
    rows.unpersist()
    return FittedModel("logistic_regression", model, enc, scaler, kind="classifier")


def fit_tree(train: DataFrame, enc: Encoding, label: str = LABEL, depth: int = 5, min_leaf: int = 50,
             seed: int = 42, weighted: bool = True) -> FittedModel:
    """Balanced regression tree on the 0/1 label: leaves hold weighted positive shares."""
    rows, _ = _prepare_fit(train, enc, scaled=False, weighted=weighted, label=label)
    params = dict(featuresCol=VECTOR, labelCol="_label", maxDepth=depth, minInstancesPerNode=min_leaf,
                  maxBins=64, seed=seed, predictionCol="_prediction")
    if weighted:
        params["weightCol"] = WEIGHT
    model = DecisionTreeRegressor(**params).fit(rows)
    rows.unpersist()
    return FittedModel("decision_tree", model, enc)


def fit_forest(train: DataFrame, enc: Encoding, label: str = LABEL, trees: int = 200, depth: int = 10,
               min_leaf: int = 25, seed: int = 42, weighted: bool = True) -> FittedModel:
    """Bootstrap forest of regression trees with balanced classes, sqrt(features) tried per split.

    Each row's node in every tree is remembered from level to level, not searched from the root again.
    """
    rows, _ = _prepare_fit(train, enc, scaled=False, weighted=weighted, label=label,
                           min_partitions=FOREST_PARTITIONS)
    weight = {"weightCol": WEIGHT} if weighted else {}
    model = RandomForestRegressor(featuresCol=VECTOR, labelCol="_label", **weight, numTrees=trees,
                                  maxDepth=depth, minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt",
                                  bootstrap=True, subsamplingRate=1.0, maxBins=64, seed=seed,
                                  cacheNodeIds=True, maxMemoryInMB=FOREST_STATISTICS_MB,
                                  predictionCol="_prediction").fit(rows)
    rows.unpersist()
    return FittedModel("random_forest", model, enc)


def fit_boosted(train: DataFrame, enc: Encoding, label: str = LABEL, rounds: int = 100, depth: int = 3,
                step: float = 0.1, seed: int = 42) -> FittedModel:
    """Gradient-boosted shallow trees with balanced weights."""
    rows, _ = _prepare_fit(train, enc, scaled=False, weighted=True, label=label)
    gbt = GBTClassifier(featuresCol=VECTOR, labelCol="_label", weightCol=WEIGHT, maxIter=rounds,
                        maxDepth=depth, stepSize=step, maxBins=64, seed=seed, predictionCol="_prediction")
    model = gbt.setProbabilityCol("_probability").setRawPredictionCol("_raw").fit(rows)
    rows.unpersist()
    return FittedModel("gradient_boosted", model, enc, kind="classifier")


#: Independent fits submitted at once: their Spark jobs interleave on the cluster.
FIT_PARALLELISM = 4


def in_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = FIT_PARALLELISM) -> list:
    """Run independent fitting tasks from a small thread pool, results in task order.

    Each task submits its own Spark jobs; running them side by side keeps the
    cluster busy while another task waits on a small job, the way Spark ML's
    tuning estimators fit candidate models in parallel.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def fit_named(name: str, train: DataFrame, enc: Encoding, label: str = LABEL) -> FittedModel:
    return {"logistic_regression": fit_logistic, "decision_tree": fit_tree,
            "random_forest": fit_forest}[name](train, enc, label)


#: Trees of a deep forest that are grown together.
TREES_AT_ONCE = 25


def fit_unweighted_forest(train: DataFrame, features: Sequence[str], label: str, trees: int = 200,
                          seed: int = 42) -> FittedModel:
    """Plain random forest classifier grown as deep as Spark allows (depth 30).

    Deep trees have about as many nodes as rows, and every partition of the rows
    holds statistics of every node. So the work is spread by tree: groups of trees
    grow side by side, each over few partitions.
    """
    enc = Encoding(FeatureSpec(tuple(features), ()), {})
    rows = fixed_layout(encode(train, enc), F.xxhash64(FEATURES, label)).select(
        F.col(label).cast("double").alias("_label"), array_to_vector(F.col(FEATURES)).alias(VECTOR)).persist()
    rows.count()  # stored once, before the groups read it at the same time

    def grow(first: int):
        return RandomForestClassifier(featuresCol=VECTOR, labelCol="_label", numTrees=min(TREES_AT_ONCE, trees - first),
                                      maxDepth=30, minInstancesPerNode=1, featureSubsetStrategy="sqrt", maxBins=64,
                                      seed=seed + first, cacheNodeIds=True, probabilityCol=f"_probability_{first}",
                                      rawPredictionCol="", predictionCol="").fit(rows)

    groups = in_parallel([lambda first=first: grow(first) for first in range(0, trees, TREES_AT_ONCE)], parallelism=8)
    rows.unpersist()
    return FittedModel("random_forest", groups, enc, kind="forests")


# Readable trees -------------------------------------------------------------------------------

@dataclass(frozen=True)
class Leaf:
    """One leaf of a fitted tree: the path conditions ``(feature index, op, threshold)``."""

    leaf_id: int
    conditions: tuple[tuple[int, str, float], ...]
    prediction: float

    def rule(self, names: Sequence[str]) -> str:
        if not self.conditions:
            return "all rows"
        return " AND ".join(f"{names[i]} {op} {value}" for i, op, value in self.conditions)

    def member(self, values: Sequence[Column]) -> Column:
        """True for rows whose feature values follow this leaf's path."""
        cond = F.lit(True)
        for i, op, value in self.conditions:
            v = values[i]
            cond = cond & ((v <= F.lit(value)) if op == "<=" else (v > F.lit(value)))
        return cond


def tree_leaves(model) -> list[Leaf]:
    """The leaves of a fitted tree over continuous features, numbered in preorder (left branch first)."""
    leaves: list[Leaf] = []

    def visit(node, path: tuple[tuple[int, str, float], ...]) -> None:
        if not node.subtreeDepth():
            leaves.append(Leaf(len(leaves), path, node.prediction()))
            return
        split = node.split()
        feature, threshold = split.featureIndex(), split.threshold()
        visit(node.leftChild(), (*path, (feature, "<=", threshold)))
        visit(node.rightChild(), (*path, (feature, ">", threshold)))

    visit(model._java_obj.rootNode(), ())
    return leaves


def leaf_index(leaves: Sequence[Leaf], values: Sequence[Column]) -> Column:
    """The preorder id of the leaf each row falls into."""
    expr = F.lit(None).cast("int")
    for leaf in reversed(leaves):
        expr = F.when(leaf.member(values), F.lit(leaf.leaf_id)).otherwise(expr)
    return expr
