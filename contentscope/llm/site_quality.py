"""Document quality with evidence from the document's site, by hierarchical empirical Bayes.

A small classifier gives each document a probability from its own bytes. Sites
and their sections then get posterior rates: a section shrinks towards its
site and a site towards the whole corpus, the more the fewer documents it has.
The strength of the shrinkage is estimated from how much sites differ. A
document's final probability joins its own evidence with its section's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentscope.llm.texts import text_bytes
from contentscope.session import new_work_path

#: Labelled documents that the classifier is fitted on, at most.
FIT_ROWS = 20_000

#: Probabilities stay this far from 0 and 1, so no single document outweighs a site.
EDGE = 0.001


@dataclass(frozen=True)
class ByteClassifier:
    """Logistic regression on the logarithm of how often each byte value occurs in 1,000 bytes."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        runs = (texts.slice(i, 500) for i in range(0, len(texts), 500))  # features are wide
        scores = np.concatenate([np.empty(0), *(byte_features(run) @ self.weights for run in runs)]) + self.intercept
        return np.clip(1 / (1 + np.exp(-np.clip(scores, -30, 30))), EDGE, 1 - EDGE)


def byte_features(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    counts = np.zeros((len(bounds) - 1, 256), np.float32)
    for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        if start < end:
            counts[i] = np.bincount(data[start:end], minlength=256) * (1000 / (end - start))
    return np.log1p(counts)


def _feature_lists(texts: pa.Array) -> pa.Array:
    values = byte_features(texts)
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, 256, dtype=np.int32), values.ravel())


def fit_classifier(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> ByteClassifier:
    """Newton's method with a ridge penalty; with one class or no rows the probability is the smoothed base rate."""
    positives = float(np.sum(labels))
    rate = (positives + 1) / (len(labels) + 2)
    base = float(np.log(rate / (1 - rate)))
    if positives in (0, len(labels)):
        return ByteClassifier(np.zeros(256), base)
    x = np.column_stack((features.astype(float), np.ones(len(labels))))
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 0
    w = np.zeros(x.shape[1])
    w[-1] = base

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - labels * z) + np.sum(penalty * w * w) / 2)

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6)
        step = np.linalg.solve(curve, slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-6:  # Newton's step may overshoot
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        w += step
    return ByteClassifier(w[:-1], float(w[-1]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, label_column: str = "quality",
                  fit_rows: int = FIT_ROWS) -> ByteClassifier:
    """Fits on at most ``fit_rows`` labelled documents, chosen by a hash of their id.

    Rows whose label is null are left out; a label other than 0 counts as 1.
    """
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", (F.col(label_column) != 0).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(fit_rows))
    features = F.arrow_udf(_feature_lists, "array<float>")
    # The limit bounds this broadcast and, with 256 numbers a row, what reaches the driver.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("label", features("text").alias("features")).limit(fit_rows).toArrow())
    flat = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit_classifier(flat.reshape(-1, 256), rows["label"].to_numpy().astype(float))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``site``, ``section``, their sums, and the prior each section's documents start from.

    ``scored`` has ``site``, ``section`` and ``p``. Only sums by section are
    shuffled, so a site with a third of all documents costs no more than others.
    """
    sections = scored.groupBy("site", "section").agg(F.sum("p").alias("p_sum"), F.count("p").alias("n"))
    path = new_work_path(scored.sparkSession, "site-sums")
    sections.write.parquet(path)
    sections = scored.sparkSession.read.parquet(path)
    sites = sections.groupBy("site").agg(F.sum("p_sum").alias("site_sum"), F.sum("n").alias("site_n"))
    rate = F.col("site_sum") / F.col("site_n")
    whole = sites.agg(F.sum("site_sum"), F.sum("site_n"), F.count("*")).first()
    total, count, n_sites = (float(v or 0) for v in whole)
    mean = min(max(total / count, EDGE), 1 - EDGE) if count else 0.5
    # Method of moments: a beta prior whose variance is that between sites.
    spread = sites.agg(F.sum(F.col("site_n") * (rate - mean) * (rate - mean))).first()[0]
    between = max(float(spread or 0) / count if count else 0, 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4) if n_sites > 1 else 1e4
    prior = (F.col("site_sum") + strength * F.lit(mean)) / (F.col("site_n") + strength)
    joined = sections.alias("s").join(sites.withColumnRenamed("site", "of_site"), F.expr("site <=> of_site"))
    return joined.select("site", "section", "p_sum", "n", prior.alias("site_prior"),
                         F.lit(float(strength)).alias("strength"), F.lit(float(mean)).alias("mean"))


def judge_documents(docs: DataFrame, classifier: ByteClassifier, site: str = "source", section: str = "lang",
                    threshold: float = 0.5) -> DataFrame:
    """``docs`` with a struct column ``site_quality``: evidence, section_prior, probability, kept.

    A document's own probability is taken out of its section's sum before it
    is used, so a site with one document just has the corpus's prior. Null
    sites and sections are groups of their own. A null or empty text has no
    evidence of its own beyond the classifier's intercept. All rows and
    columns are returned; a column named ``site_quality`` is replaced.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(classifier)
    judged = F.arrow_udf(lambda texts: pa.array(model.value.probabilities(texts), pa.float64()), "double")
    docs = docs.drop("site_quality")
    posteriors = site_posteriors(docs.select(F.col(site).alias("site"), F.col(section).alias("section"),
                                             judged("text").alias("p")))
    path = new_work_path(spark, "site-posteriors")
    posteriors.write.parquet(path)
    # Read back, the table has a measured size, by which Spark chooses how to join it.
    known = spark.read.parquet(path).select(F.struct("*").alias("__site"))
    rows = docs.withColumn("__p", judged("text"))
    joined = rows.join(known, rows[site].eqNullSafe(F.col("__site.site"))
                       & rows[section].eqNullSafe(F.col("__site.section")), "left")
    others = F.col("__site.n") - 1
    prior = ((F.col("__site.p_sum") - F.col("__p") + F.col("__site.strength") * F.col("__site.site_prior"))
             / (others + F.col("__site.strength")))
    prior = F.least(F.greatest(prior, F.lit(EDGE)), F.lit(1 - EDGE))
    final = 1 / (1 + F.exp(-(_logit(F.col("__p")) + _logit(prior) - _logit(F.col("__site.mean")))))
    return (joined.withColumn("__prior", prior).withColumn("__final", final)
            .withColumn("site_quality", F.struct(
                F.col("__p").alias("evidence"), F.col("__prior").alias("section_prior"),
                F.col("__final").alias("probability"), (F.col("__final") >= threshold).alias("kept")))
            .select(*docs.columns, "site_quality"))
