"""How sure a comparison of rankings is: metrics over many resamples of whole clients.

Pages of one client resemble each other, so a resample draws clients, not
pages. A client's number of draws in a resample is a Poisson count that follows
from a hash of both, so a rerun gives the same interval.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentscope.operators.ordering import BUCKET, Bucketing, asc, desc, tag_buckets

METRICS = ("precision_at_50", "average_precision", "roc_auc")

#: Scores and clients in one part of a ranking, and resamples that a task works on at once.
PART, AT_ONCE = Bucketing(rows_per_bucket=20_000), 50
#: Parts of 1 in which fractions are summed, so that the order of adding changes nothing.
FINE = 2.0 ** 40


def poisson_draws(key: Column) -> Column:
    """A count with mean 1 that follows from the hash ``key``."""
    chance = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    reached = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(12)]
    return F.size(F.filter(F.array(*map(F.lit, reached)), lambda limit: chance >= limit))


def client_draws(clients: DataFrame, resamples: int, seed: int = 42) -> DataFrame:
    """``client_id``, ``resample`` and ``draws`` wherever a client is drawn; resample 0 has each client once."""
    numbered = clients.select("client_id", F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("resample"))
    drawn = poisson_draws(F.xxhash64(F.lit(seed), "client_id", "resample"))
    return (numbered.withColumn("draws", F.when(F.col("resample") == 0, 1).otherwise(drawn).cast("long"))
            .where("draws > 0"))


def draws_of(part: pd.DataFrame, resamples: int) -> np.ndarray:
    """How often each client of ``part`` (a row) is drawn in each resample (a column)."""
    draws = np.zeros((len(part), resamples + 1), dtype="int64")
    for row, (resample, times) in enumerate(zip(part["resample"], part["draws"])):
        draws[row, resample] = times
    return draws


def first_hits(scored: DataFrame, draws: DataFrame, k: int) -> DataFrame:
    """``scorer``, ``resample`` and the share of positives among the first ``k`` pages drawn.

    A client that is drawn fills these places with its own first ``k`` pages at the latest, so no others are looked at.
    """
    own = Window.partitionBy("scorer", "client_id").orderBy(F.desc("score"), "content_id")
    best = scored.withColumn("_own", F.row_number().over(own)).where(F.col("_own") <= k)
    rows = (best.join(draws.withColumnRenamed("client_id", "_client"), F.col("client_id").eqNullSafe(F.col("_client")))
            .select("scorer", "resample", "content_id", "score", "draws", "label"))
    ordered = Window.partitionBy("scorer", "resample").orderBy(F.desc("score"), "content_id")
    place = F.sum("draws").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Of a page that is drawn more often than there is room among the first k, only some copies count.
    room = F.greatest(F.lit(0), F.least("draws", F.lit(k) - F.col("place") + F.col("draws")))
    return rows.withColumn("place", place).groupBy("scorer", "resample").agg(
        (F.sum(room * F.col("label")) / F.sum(room)).alias("precision_at_50"))


def resampled_metrics(scored: DataFrame, resamples: int, k: int = 50, seed: int = 42) -> DataFrame:
    """``scorer``, ``resample`` and the ``METRICS`` of each resample.

    ``scored`` has scorer, client_id, content_id, label (0 or 1) and score. A
    client that is drawn twice counts all its pages twice. Pages are ranked once,
    not once for each resample: every part of the ranking is weighted by the draws
    of its clients, on top of what each resample has in the parts above.
    """
    draws = client_draws(scored.select("client_id").distinct(), resamples, seed)
    counts = scored.groupBy("scorer", F.col("score").cast("double").alias("score"), "client_id").agg(
        F.count("*").alias("pages"), F.sum(F.col("label").cast("long")).alias("hits"))
    ranked, _ = tag_buckets(counts, [asc("scorer"), desc("score")], PART)  # equal scores share a part
    pairs = draws.groupBy("client_id").agg(F.collect_list(F.struct("resample", "draws")).alias("drawn")).select(
        F.col("client_id").alias("_client"), "drawn.resample", "drawn.draws")
    # Null clients are one client.
    parts = (ranked.groupBy("scorer", BUCKET, "client_id").agg(F.collect_list(F.struct("score", "pages", "hits")).alias("rows"))
             .join(pairs, F.col("client_id").eqNullSafe(F.col("_client")))
             .select("scorer", BUCKET, "rows.score", "rows.pages", "rows.hits", "resample", "draws"))

    def totals(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        draws = draws_of(part, resamples)
        found = {c: np.array([x.sum() for x in part[c]]) @ draws for c in ("pages", "hits")}
        return pd.DataFrame({"scorer": key[0], BUCKET: key[1], "resample": np.arange(resamples + 1), **found})

    def sums(key: tuple, part: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        draws, above = draws_of(part, resamples), above.sort_values("resample")
        client = np.repeat(np.arange(len(part)), part["score"].map(len))
        score, pages, hits = (np.concatenate(part[c].to_list()) for c in ("score", "pages", "hits"))
        order = np.argsort(-score, kind="stable")
        client, score, pages, hits = client[order], score[order], pages[order, None], hits[order, None]
        last = np.flatnonzero(np.append(score[1:] != score[:-1], True))  # of each run of equal scores
        found = []
        for some in np.split(np.arange(resamples + 1), range(AT_ONCE, resamples + 1, AT_ONCE)):
            drawn = draws[:, some][client]
            n, n_hits = (np.vstack([before, before + np.cumsum(drawn * x, axis=0)[last]]) for x, before in (
                (pages, above["pages_above"].to_numpy()[some]), (hits, above["hits_above"].to_numpy()[some])))
            positive, misses = np.diff(n_hits, axis=0), n - n_hits
            precisions = positive * (n_hits[1:] / np.maximum(n[1:], 1))
            whole = np.floor(precisions)
            found.append(pd.DataFrame({
                "scorer": key[0], "resample": some, "all": n[-1] - n[0], "positive": positive.sum(axis=0),
                "whole": whole.sum(axis=0).astype("int64"), "rest": np.rint((precisions - whole) * FINE).astype("int64").sum(axis=0),
                "lost_twice": (positive * (misses[:-1] + misses[1:])).sum(axis=0)}))
        return pd.concat(found)

    by_part = parts.groupBy("scorer", BUCKET).applyInPandas(totals, f"scorer string, {BUCKET} int, resample int, pages long, hits long")
    earlier = Window.partitionBy("scorer", "resample").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    above = by_part.select("scorer", BUCKET, "resample", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_above") for c in ("pages", "hits")])
    names = ("all", "positive", "whole", "rest", "lost_twice")
    found = parts.groupBy("scorer", BUCKET).cogroup(above.groupBy("scorer", BUCKET)).applyInPandas(
        sums, "scorer string, resample int, " + ", ".join(f"`{c}` long" for c in names))
    found = found.groupBy("scorer", "resample").agg(*[F.sum(F.col(c).cast("decimal(28,0)")).cast("double").alias(c) for c in names])
    positive, negative = F.col("positive"), F.col("all") - F.col("positive")
    both = (positive > 0) & (negative > 0)
    return found.join(first_hits(scored, draws, k), ["scorer", "resample"]).select(
        "scorer", "resample", "precision_at_50",
        F.when(both, (F.col("whole") + F.col("rest") / FINE) / positive).otherwise(0.0).alias("average_precision"),
        F.when(both, 1 - F.col("lost_twice") / 2 / (positive * negative)).otherwise(0.0).alias("roc_auc"))


def difference_intervals(scored: DataFrame, scorers: Sequence[str], resamples: int = 1000, seed: int = 42) -> DataFrame:
    """For each metric and pair of ``scorers``: both values, their difference and its 95% interval over the resamples.

    A difference is taken within a resample, so what makes a resample easy or
    hard for both doesn't widen the interval.
    """
    metrics = F.map_from_arrays(F.collect_list("scorer"), F.collect_list(F.struct(*METRICS)))  # one entry for each scorer
    by_resample = resampled_metrics(scored, resamples, seed=seed).groupBy("resample").agg(metrics.alias("of"))
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(a).alias("scorer_a"), F.lit(b).alias("scorer_b"),
                               F.col("of")[a][m].alias("value_a"), F.col("of")[b][m].alias("value_b"))
                      for m in METRICS for a, b in combinations(scorers, 2)])
    rows = by_resample.select("resample", F.inline(pairs)).withColumn("difference", F.col("value_a") - F.col("value_b"))
    whole = F.col("resample") == 0
    drawn = F.when(~whole, F.col("difference"))
    found = rows.groupBy("metric", "scorer_a", "scorer_b").agg(
        *[F.max(F.when(whole, F.col(c))).alias(c) for c in ("value_a", "value_b", "difference")],
        F.percentile(drawn, F.lit(0.025)).alias("lower"), F.percentile(drawn, F.lit(0.975)).alias("upper"))
    return found.withColumn("excludes_zero", (F.col("lower") > 0) | (F.col("upper") < 0))
