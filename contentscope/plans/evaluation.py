"""Jobs that evaluate and summarise the rule baseline and the final-queue rules.

Metrics read any ``(label, score)`` columns; here the score is the baseline
refresh score and the label the decline label of the same prepared page. The
final-queue rules are exercised with a fixed stand-in probability, so their
results are exact and need no fitted model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentscope.functions.numbers import round_half_up
from contentscope.operators import metrics as M
from contentscope.operators import signals as G
from contentscope.operators.ordering import asc, desc, exact_quantiles, top_k
from contentscope.operators.scoring import (
    BASELINE_ACTIONS, CONFIDENCE_LEVELS, FINAL_ACTIONS, blend_rules, stand_in_probability)
from contentscope.plans.snapshot import baseline_queue_of, prepared_pages

LABEL, SCORE = "is_declining_label", "baseline_refresh_score"


def baseline_precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Share of declining pages among the top 20, 50 and 100 of the rule baseline."""
    return M.precision_at_k(baseline_queue_of(spark, root), LABEL, SCORE, (20, 50, 100), tie="content_id")


def baseline_threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the rule baseline cut at 0.5."""
    return M.threshold_metrics(baseline_queue_of(spark, root), LABEL, SCORE, 0.5)


def baseline_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the rule baseline."""
    return M.roc_auc(baseline_queue_of(spark, root), LABEL, SCORE)


def baseline_average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-wise average precision of the rule baseline."""
    return M.average_precision(baseline_queue_of(spark, root), LABEL, SCORE)


def baseline_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall and F1 of the rule baseline cut at 0.5."""
    return M.class_report(baseline_queue_of(spark, root), LABEL, F.col(SCORE) >= F.lit(0.5))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Review workload and hit rate at score cutoffs 0.1 to 0.9."""
    return M.threshold_sweep(baseline_queue_of(spark, root), LABEL, SCORE)


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean baseline score against the observed decline rate in ten score bins."""
    return M.calibration_table(baseline_queue_of(spark, root), LABEL, SCORE, 10)


def error_slices(spark: SparkSession, root: str) -> DataFrame:
    """Error rates of the rule baseline per content type."""
    queue = baseline_queue_of(spark, root).select("content_id", LABEL, SCORE)
    types = prepared_pages(spark, root).select("content_id", "content_type")
    return M.error_slices(queue.join(types, "content_id"), "content_type", LABEL, SCORE, 0.5)


def queue_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of suggested actions (all four, absent ones 0) and trend directions in the baseline queue."""
    queue = baseline_queue_of(spark, root)
    actions = G.value_counts(queue, "suggested_action_baseline", "suggested_action_baseline", BASELINE_ACTIONS)
    trends = G.value_counts(queue, "trend_direction", "trend_direction")
    return actions.unionByName(trends)


def reason_code_counts(spark: SparkSession, root: str, top: int = 12) -> DataFrame:
    """The most frequent individual reason codes in the baseline queue."""
    codes = baseline_queue_of(spark, root).select(
        "content_id", F.explode(F.split(F.col("reason_codes"), r"\|")).alias("reason_code"))
    counts = codes.groupBy("reason_code").agg(F.count_distinct("content_id").cast("long").alias("pages"))
    best = top_k(counts, [desc("pages"), asc("reason_code")], top)
    # At most ``top`` rows reach this window.
    w = Window.orderBy(F.col("pages").desc(), F.col("reason_code").asc())
    return best.select(F.row_number().over(w).alias("code_rank"), "reason_code", "pages")


def baseline_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, top and median score, and the positive rate of the top 50 of the baseline queue."""
    queue = baseline_queue_of(spark, root)
    (median,) = exact_quantiles(queue, SCORE, [0.5])
    return queue.agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.max(SCORE).alias("top_score"),
        F.lit(median).cast("double").alias("median_score"),
        F.avg(F.when(F.col("baseline_rank") <= 50, F.col(LABEL).cast("double"))).alias("top50_positive_rate"))


# Final-queue rules under the stand-in probability ---------------------------------------------

FINAL_RULES_COLUMNS = ("content_id", "final_rank", "stand_in_probability", "final_refresh_score",
                       "final_reason_codes", "suggested_action", "confidence")


def final_rules_queue(spark: SparkSession, root: str) -> DataFrame:
    """The baseline queue blended with the stand-in probability (every final-queue column)."""
    queue = baseline_queue_of(spark, root).withColumn(
        "stand_in_probability", stand_in_probability(F.col("days_since_last_update"), F.col(LABEL)))
    return blend_rules(queue, "stand_in_probability").persist()


def final_queue_rules(spark: SparkSession, root: str) -> DataFrame:
    """Blend, reason, action and confidence rules applied to a fixed stand-in probability."""
    return final_rules_queue(spark, root).select(*FINAL_RULES_COLUMNS)


#: Short action names used in previews.
ACTION_LABELS = {"refresh_and_review_ctr": "refresh + CTR", "refresh_and_review_engagement": "refresh + engagement",
                 "expand_and_refresh": "expand + refresh"}


def readable_action(c: Column) -> Column:
    """Short action names for previews; other actions unchanged."""
    return F.coalesce(F.create_map(*[F.lit(x) for pair in ACTION_LABELS.items() for x in pair])[c], c)


def queue_preview(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top ten of the final queue as readable text."""
    best = top_k(final_rules_queue(spark, root), [asc("final_rank")], k)
    return best.select(
        "final_rank",
        F.format_string("%.1f", round_half_up(F.col("final_refresh_score"), 1)).alias("score"),
        F.format_string("%.3f", F.col("stand_in_probability")).alias("probability"),
        readable_action(F.col("suggested_action")).alias("action"),
        F.replace(F.replace(F.col("final_reason_codes"), F.lit("_"), F.lit(" ")), F.lit("|"), F.lit(", "))
        .alias("reasons"),
        F.format_number(F.col("impressions_90d"), 0).alias("impressions"),
        F.format_number(F.col("sessions_90d"), 0).alias("sessions"),
        "trend_direction")


def final_queue_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every suggested action and confidence label in the final queue (absent ones 0)."""
    queue = final_rules_queue(spark, root)
    return (G.value_counts(queue, "suggested_action", "suggested_action", FINAL_ACTIONS)
            .unionByName(G.value_counts(queue, "confidence", "confidence", CONFIDENCE_LEVELS)))


def queue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positive rate, p80 and p50 of the final score, top score and high-confidence count."""
    queue = final_rules_queue(spark, root)
    p80, p50 = exact_quantiles(queue, "final_refresh_score", [0.8, 0.5])
    return queue.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.avg(F.col(LABEL).cast("double")), F.lit(0.0)).alias("positive_rate"),
        F.lit(p80).cast("double").alias("p80_score"), F.lit(p50).cast("double").alias("p50_score"),
        F.max("final_refresh_score").alias("top_score"),
        F.count_if(F.col("confidence") == "high").cast("long").alias("high_confidence"))
