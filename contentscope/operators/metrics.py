"""Evaluation of any ``(label, score)`` table: ranking, threshold and calibration metrics.

Ranking metrics work on the distinct scores with their class counts, ordered
by the distributed running sum of ``ordering``; nothing is collected but the
final numbers. Precision at k reads only the top rows (each task keeps its own
best k before the merge).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentscope.operators.ordering import (
    DEFAULT_BUCKETING, Bucketing, asc, desc, grouped_row_number, running_total, top_k)


def _ratio0(num: Column, den: Column) -> Column:
    """num / den, 0 on a zero denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score: positives and negatives."""
    return df.groupBy(F.col(score).cast("double").alias("_score")).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"),
        F.sum((F.lit(1) - F.col(label)).cast("long")).alias("_neg"))


def precision_at_k(df: DataFrame, label: str, score: str, ks: Sequence[int] = (20, 50, 100),
                   tie: str = "content_id") -> DataFrame:
    """Mean label of the first min(k, n) rows by score descending, then ``tie``; 0 if empty.

    Only the best max(k) rows are gathered (each task keeps its own best ones
    before the merge); one aggregate over them gives every k.
    """
    spark = df.sparkSession
    top = top_k(df.select(label, score, tie), [desc(score), asc(tie)], max(ks))
    # The window runs over at most max(ks) rows that the limit already gathered.
    ranked = top.withColumn("_rn", F.row_number().over(Window.orderBy(F.col(score).desc(), F.col(tie).asc())))
    y = F.col(label).cast("double")
    row = ranked.agg(*[F.avg(F.when(F.col("_rn") <= k, y)).alias(f"p{i}") for i, k in enumerate(ks)]).first()
    values = [(int(k), float(row[f"p{i}"]) if row[f"p{i}"] is not None else 0.0) for i, k in enumerate(ks)]
    return spark.createDataFrame(values, "k int, precision double")


def confusion(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """One row: tp, fp, fn, tn at ``score >= threshold``."""
    pred = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    return df.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                  F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))


def threshold_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 at ``score >= threshold``; 0 on a zero denominator."""
    c = confusion(df, label, score, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    m = c.select(
        _ratio0(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio0(tp, tp + fp).alias("precision"),
        _ratio0(tp, tp + fn).alias("recall"))
    m = m.withColumn("f1", _ratio0(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                   F.col("precision") + F.col("recall")))
    return m.select(F.expr("stack(4, 'accuracy', accuracy, 'precision', precision, 'recall', recall, "
                           "'f1', f1) AS (metric, value)"))


def roc_auc(df: DataFrame, label: str, score: str, bucketing: Bucketing = DEFAULT_BUCKETING) -> DataFrame:
    """Positives, negatives and the area under the ROC curve (ties count half; 0.0 with one class)."""
    counts = score_counts(df, label, score)
    cum = running_total(counts, [asc("_score")], ["_neg"], bucketing=bucketing)
    pairs = F.col("_pos") * ((F.col("cum__neg") - F.col("_neg")).cast("double") + F.lit(0.5) * F.col("_neg"))
    s = cum.agg(F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
                F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"),
                F.sum(pairs).alias("_won"))
    p, n = F.col("positives"), F.col("negatives")
    return s.select("positives", "negatives",
                    F.when((p > 0) & (n > 0), F.col("_won") / (p.cast("double") * n))
                    .otherwise(F.lit(0.0)).alias("roc_auc"))


def average_precision(df: DataFrame, label: str, score: str,
                      bucketing: Bucketing = DEFAULT_BUCKETING) -> DataFrame:
    """Step-wise average precision over distinct scores, descending (0.0 with one class)."""
    counts = score_counts(df, label, score).withColumn("_all", F.col("_pos") + F.col("_neg"))
    cum = running_total(counts, [desc("_score")], ["_pos", "_all"], bucketing=bucketing)
    s = cum.agg(F.coalesce(F.sum("_pos"), F.lit(0)).alias("_p"), F.coalesce(F.sum("_neg"), F.lit(0)).alias("_n"),
                F.sum(F.col("_pos") * (F.col("cum__pos") / F.col("cum__all").cast("double"))).alias("_sum"))
    return s.select(F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_sum") / F.col("_p").cast("double"))
                    .otherwise(F.lit(0.0)).alias("average_precision"))


def class_report(df: DataFrame, label: str, prediction: Column) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means."""
    y = F.col(label) == 1
    p = prediction
    c = df.agg(F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
               F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def f1(pr: Column, rc: Column) -> Column:
        return _ratio0(F.lit(2.0) * pr * rc, pr + rc)

    m = c.select(
        "tp", "fp", "fn", "tn",
        _ratio0(tp, tp + fp).alias("p1"), _ratio0(tp, tp + fn).alias("r1"),
        _ratio0(tn, tn + fn).alias("p0"), _ratio0(tn, tn + fp).alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"),
        _ratio0(tp + tn, tp + tn + fp + fn).alias("acc"))
    m = m.withColumns({"f1_1": f1(F.col("p1"), F.col("r1")), "f1_0": f1(F.col("p0"), F.col("r0"))})
    total = (F.col("s0") + F.col("s1"))

    def wmean(a: str, b: str) -> Column:
        return _ratio0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), total)

    def row(name: str, pr: Column, rc: Column, f: Column, support: Column) -> Column:
        return F.struct(F.lit(name).alias("row_label"), pr.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = [
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), total),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2, total),
        row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f1_0", "f1_1"), total),
    ]
    return (m.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.col("r.row_label").alias("row_label"), F.col("r.precision").cast("double").alias("precision"),
                    F.col("r.recall").cast("double").alias("recall"), F.col("r.f1").cast("double").alias("f1"),
                    F.col("r.support").cast("long").alias("support")))


def base_rate(df: DataFrame, label: str) -> DataFrame:
    """Rows, positive rate p (0 if empty) and majority-class accuracy max(p, 1 - p)."""
    s = df.agg(F.count(F.lit(1)).alias("rows"),
               F.coalesce(F.avg(F.col(label).cast("double")), F.lit(0.0)).alias("positive_rate"))
    return s.withColumn("majority_accuracy", F.greatest(F.col("positive_rate"), F.lit(1.0) - F.col("positive_rate")))


def threshold_sweep(df: DataFrame, label: str, score: str,
                    cutoffs: Sequence[float] = tuple(round(0.1 * i, 1) for i in range(1, 10))) -> DataFrame:
    """Rows captured, hits, false alarms, precision and recall at each score cutoff.

    Each row is counted once, in the band of the highest cutoff it reaches
    (a ``when`` chain over the sorted cutoffs); captured counts are then running
    sums over the few bands, from the top cutoff down.
    """
    spark: SparkSession = df.sparkSession
    cuts = sorted(float(c) for c in cutoffs)
    band = F.lit(-1)
    for i, c in enumerate(cuts):
        band = F.when(F.col(score) >= F.lit(c), F.lit(i)).otherwise(band)
    y = F.col(label) == 1
    bands = {r["band"]: (r["rows"], r["pos"]) for r in
             df.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(y).alias("pos")).collect()}
    all_pos = sum(p for _, p in bands.values())
    out, rows, pos = [], 0, 0
    for i in range(len(cuts) - 1, -1, -1):
        r, p = bands.get(i, (0, 0))
        rows, pos = rows + r, pos + p
        out.append((cuts[i], rows, pos, rows - pos, pos / rows if rows else 0.0, pos / all_pos if all_pos else 0.0))
    return spark.createDataFrame(sorted(out), "cutoff double, captured long, true_positives long, "
                                              "false_positives long, precision double, recall double")


def calibration_table(df: DataFrame, label: str, score: str, bins: int = 10) -> DataFrame:
    """Equal-width score bins over [0, 1]: rows, mean score and observed rate per non-empty bin."""
    b = F.least(F.floor(F.col(score) * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return (df.groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(score).cast("double")).alias("mean_score"),
                 F.avg(F.col(label).cast("double")).alias("observed_rate")))


def error_slices(df: DataFrame, by: str, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Per group: rows, positives, false positive and negative rates, precision and recall."""
    pred = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    g = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.count_if(y).alias("positives"),
                           F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                           F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return g.select(by, "rows", "positives",
                    _ratio0(fp, fp + tn).alias("false_positive_rate"),
                    _ratio0(fn, tp + fn).alias("false_negative_rate"),
                    _ratio0(tp, tp + fp).alias("precision"),
                    _ratio0(tp, tp + fn).alias("recall"))


def grouped_scorer_metrics(long: DataFrame, group: str, label: str, score: str, tie: str = "content_id",
                           ks: Sequence[int] = (20, 50, 100), threshold: float = 0.5,
                           bucketing: Bucketing = DEFAULT_BUCKETING) -> DataFrame:
    """Long table ``(group, metric, value)``: precision at k, average precision, ROC AUC and threshold metrics.

    ``long`` holds one row per (group, scored row), e.g. every scorer's score
    of the same held-out pages. Each metric family is one grouped
    computation over all groups at once.
    """
    y = F.col(label) == 1
    n = long.count()
    ranked = grouped_row_number(long.select(group, label, score, tie), group, [desc(score), asc(tie)], "_rn",
                                bucketing, n)
    pk = ranked.groupBy(group).agg(*[
        F.coalesce(F.avg(F.when(F.col("_rn") <= k, F.col(label).cast("double"))), F.lit(0.0)).alias(f"precision_at_{k}")
        for k in ks])
    pred = F.col(score) >= F.lit(threshold)
    c = long.groupBy(group).agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                                F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    th = c.select(group, _ratio0(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                  _ratio0(tp, tp + fp).alias("precision"), _ratio0(tp, tp + fn).alias("recall"))
    th = th.withColumn("f1", _ratio0(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))
    auc = grouped_roc_auc(long, group, label, score, bucketing, n).select(group, "roc_auc")
    ap = grouped_average_precision(long, group, label, score, bucketing, n)
    wide = pk.join(ap, group, "full_outer").join(auc, group, "full_outer").join(th, group, "full_outer")
    names = [f"precision_at_{k}" for k in ks] + ["average_precision", "roc_auc", "accuracy", "precision",
                                                  "recall", "f1"]
    return wide.select(group, F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("m")) \
        .select(group, "m.metric", "m.value")


def scorer_metrics(df: DataFrame, label: str, score: str, scorer: str, tie: str = "content_id",
                   bucketing: Bucketing = DEFAULT_BUCKETING) -> DataFrame:
    """Long table ``(scorer, metric, value)`` of every ranking and threshold metric of one score."""
    long = df.select(F.lit(scorer).alias("scorer"), label, score, tie)
    return grouped_scorer_metrics(long, "scorer", label, score, tie, bucketing=bucketing)


def grouped_average_precision(df: DataFrame, group: str, label: str, score: str,
                              bucketing: Bucketing = DEFAULT_BUCKETING, n: int | None = None) -> DataFrame:
    """Step-wise average precision per group (0.0 when a group has one class)."""
    counts = df.groupBy(group, F.col(score).cast("double").alias("_score")).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"), F.count(F.lit(1)).alias("_all"))
    cum = running_total(counts, [asc(group), desc("_score")], ["_pos", "_all"], bucketing=bucketing, n=n)
    starts = cum.groupBy(group).agg(F.min(F.col("cum__pos") - F.col("_pos")).alias("_p0"),
                                    F.min(F.col("cum__all") - F.col("_all")).alias("_a0"))
    prec = (F.col("cum__pos") - F.col("_p0")) / (F.col("cum__all") - F.col("_a0")).cast("double")
    s = (cum.join(starts, group).groupBy(group)
         .agg(F.sum("_pos").alias("_p"), F.sum("_all").alias("_n"), F.sum(F.col("_pos") * prec).alias("_sum")))
    return s.select(group, F.when((F.col("_p") > 0) & (F.col("_n") > F.col("_p")),
                                  F.col("_sum") / F.col("_p").cast("double")).otherwise(F.lit(0.0))
                    .alias("average_precision"))


def grouped_roc_auc(df: DataFrame, group: str, label: str, score: str,
                    bucketing: Bucketing = DEFAULT_BUCKETING, n: int | None = None) -> DataFrame:
    """Area under the ROC curve per group (ties count half; 0.0 when a group has one class).

    One distributed running count over ``(group, score)`` serves every group;
    each group's start offset comes from a table with one row per group.
    """
    counts = df.groupBy(group, F.col(score).cast("double").alias("_score")).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"), F.sum((F.lit(1) - F.col(label)).cast("long")).alias("_neg"))
    cum = running_total(counts, [asc(group), asc("_score")], ["_neg"], bucketing=bucketing, n=n)
    cum = cum.withColumn("_below", F.col("cum__neg") - F.col("_neg"))
    starts = cum.groupBy(group).agg(F.min("_below").alias("_start"))
    won = F.col("_pos") * ((F.col("_below") - F.col("_start")).cast("double") + F.lit(0.5) * F.col("_neg"))
    s = (cum.join(starts, group)
         .groupBy(group).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
                             F.sum(won).alias("_won")))
    p, n = F.col("positives"), F.col("negatives")
    return s.select(group, p.cast("long").alias("positives"), n.cast("long").alias("negatives"),
                    F.when((p > 0) & (n > 0), F.col("_won") / (p.cast("double") * n)).otherwise(F.lit(0.0))
                    .alias("roc_auc"))
