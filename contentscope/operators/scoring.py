"""Rule scoring: the transparent baseline queue and the blended final queue.

Scores, reason codes, actions and confidence labels are native column
expressions (arrays for the ordered reason lists), so rules run inside
generated code with no Python per row. Table-wide statistics (percentile
ranks, min/max, score quantiles) come from distributed helpers and enter the
plan as literals or broadcast value tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentscope.operators.ordering import (
    DEFAULT_BUCKETING, Bucketing, asc, desc, exact_quantiles, global_row_number, with_ranks)


@dataclass(frozen=True)
class BaselineWeights:
    """Weights of the four baseline components (they sum to 1)."""

    visibility: float = 0.40
    freshness: float = 0.30
    position: float = 0.25
    depth: float = 0.05


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds of the reason-code rules; rates are x100."""

    stale_days: int = 180
    visible_impressions: int = 500
    demand_impressions: int = 100
    thin_words: int = 1200
    thin_impressions: int = 250
    page_one_position: float = 10.0
    decay_age_days: int = 180
    ctr_position: float = 20.0
    low_ctr: float = 0.5
    engagement_sessions: int = 30
    low_engagement: float = 30.0
    model_risk_probability: float = 0.65
    model_opportunity_probability: float = 0.5
    high_confidence_sessions: int = 10


RULES = RuleThresholds()

BASELINE_QUEUE_COLUMNS = (
    "content_id", "client_id", "baseline_rank", "baseline_refresh_score", "visibility_score",
    "freshness_risk_score", "position_opportunity_score", "depth_gap_score", "reason_codes",
    "suggested_action_baseline", "is_declining_label", "impressions_90d", "clicks_90d", "sessions_90d",
    "avg_position", "ctr", "engagement_rate", "scroll_rate", "content_age_days", "days_since_last_update",
    "word_count", "trend_direction")

FINAL_QUEUE_COLUMNS = (
    "final_rank", "content_id", "client_id", "final_refresh_score", "best_model_name",
    "best_model_probability", "baseline_refresh_score", "confidence", "suggested_action",
    "final_reason_codes", "is_declining_label", "impressions_90d", "clicks_90d", "sessions_90d",
    "avg_position", "ctr", "content_age_days", "days_since_last_update", "word_count", "trend_direction",
    "competition_level", "content_type", "main_intent", "age_tier", "freshness_tier", "word_count_tier",
    "impression_tier", "position_tier")

CONTEXT_COLUMNS = ("competition_level", "content_type", "main_intent", "age_tier", "freshness_tier",
                   "word_count_tier", "impression_tier", "position_tier")

#: Suggested actions of the baseline queue, in rule order.
BASELINE_ACTIONS = ("expand_and_refresh", "refresh_and_review_ctr", "refresh", "monitor")
#: Suggested actions of the final queue.
FINAL_ACTIONS = ("monitor", "refresh", "refresh_and_review_ctr", "refresh_and_review_engagement",
                 "expand_and_refresh")
CONFIDENCE_LEVELS = ("high", "medium", "low")


def min_max(df: DataFrame, column: str) -> tuple[float, float]:
    """Column extremes as driver literals (one aggregate row)."""
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def minmax_scaled(c: Column, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); all zeros when the column is constant or empty."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (c - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _low_ctr(r: RuleThresholds) -> Column:
    return ((F.col("impressions_90d") >= r.visible_impressions) & (F.col("avg_position") > 0)
            & (F.col("avg_position") <= r.ctr_position) & (F.col("ctr") < r.low_ctr))


def _low_engagement(r: RuleThresholds) -> Column:
    def low(c: str) -> Column:
        return (F.col(c) > 0) & (F.col(c) < r.low_engagement)
    return (F.col("sessions_90d") >= r.engagement_sessions) & (low("engagement_rate") | low("scroll_rate"))


def baseline_reasons(r: RuleThresholds = RULES) -> Column:
    """Ordered reason codes of the baseline rules as an array, with the fallback code."""
    rules = [
        ("stale_visible_page", (F.col("days_since_last_update") >= r.stale_days)
         & (F.col("impressions_90d") >= r.visible_impressions)),
        ("declining_with_demand", (F.lower(F.col("trend_direction")) == "down")
         & (F.col("impressions_90d") >= r.demand_impressions)),
        ("thin_visible_page", (F.col("word_count") > 0) & (F.col("word_count") < r.thin_words)
         & (F.col("impressions_90d") >= r.thin_impressions)),
        ("page_one_decay_risk", (F.col("avg_position") > 0) & (F.col("avg_position") <= r.page_one_position)
         & (F.col("content_age_days") >= r.decay_age_days)),
        ("low_ctr_visible_page", _low_ctr(r)),
        ("low_engagement_visible_page", _low_engagement(r)),
    ]
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    return F.when(F.size(codes) == 0, F.array(F.lit("general_refresh_review"))).otherwise(codes)


def baseline_action(reasons: Column) -> Column:
    """First matching action for an array of baseline reason codes."""
    def has(code: str) -> Column:
        return F.array_contains(reasons, code)

    return (F.when(has("thin_visible_page"), "expand_and_refresh")
            .when(has("low_ctr_visible_page"), "refresh_and_review_ctr")
            .when(has("stale_visible_page") | has("declining_with_demand"), "refresh")
            .otherwise("monitor"))


def baseline_scores(prepared: DataFrame, weights: BaselineWeights = BaselineWeights(),
                    bucketing: Bucketing = DEFAULT_BUCKETING, n: int | None = None) -> DataFrame:
    """Add the four components and the clipped weighted ``baseline_refresh_score``."""
    df = with_ranks(prepared, {"impressions_90d": "visibility_score", "days_since_last_update": "freshness_risk_score",
                               "word_count": "_word_rank"}, scale_by_rows=True, null_as_zero=True, bucketing=bucketing,
                    n=n)
    q = clip(F.col("avg_position"), 1.0, 50.0)
    lo, hi = min_max(prepared.select(clip(F.col("avg_position"), 1.0, 50.0).alias("q")), "q")
    v = F.col("visibility_score")
    df = df.withColumns({
        "position_opportunity_score": F.when(
            F.col("avg_position") > 0, (F.lit(1.0) - minmax_scaled(q, lo, hi)) * v).otherwise(F.lit(0.0)),
        "depth_gap_score": (F.lit(1.0) - F.col("_word_rank")) * v,
    }).drop("_word_rank")
    score = (F.lit(weights.visibility) * v + F.lit(weights.freshness) * F.col("freshness_risk_score")
             + F.lit(weights.position) * F.col("position_opportunity_score")
             + F.lit(weights.depth) * F.col("depth_gap_score"))
    return df.withColumn("baseline_refresh_score", clip(score, 0.0, 1.0))


def baseline_queue(prepared: DataFrame, rules: RuleThresholds = RULES,
                   bucketing: Bucketing = DEFAULT_BUCKETING) -> DataFrame:
    """Rank prepared pages by the rule score, with reason codes and an action.

    Fails on empty input. Ranks are 1..n by score descending, then ``content_id``.
    """
    n = prepared.count()
    if n == 0:
        raise ValueError("the prepared feature table is empty")
    df = baseline_scores(prepared, bucketing=bucketing, n=n)
    reasons = baseline_reasons(rules)
    df = df.withColumns({
        "reason_codes": F.array_join(reasons, "|"),
        "suggested_action_baseline": baseline_action(reasons),
    })
    df = global_row_number(df, [desc("baseline_refresh_score"), asc("content_id")], "baseline_rank", bucketing, n)
    return df.select(*BASELINE_QUEUE_COLUMNS)


# Final queue -------------------------------------------------------------------------------


def final_reasons(baseline_codes: Column, p: Column, rules: RuleThresholds = RULES) -> Column:
    """Baseline codes plus the model and review codes that hold, first occurrence kept."""
    extra = F.array_compact(F.array(
        F.when(p >= rules.model_risk_probability, F.lit("model_decline_risk")),
        F.when((p >= rules.model_opportunity_probability)
               & (F.col("impressions_90d") >= rules.visible_impressions), F.lit("visible_model_opportunity")),
        F.when(_low_ctr(rules), F.lit("ctr_review_candidate")),
        F.when(_low_engagement(rules), F.lit("engagement_review_candidate")),
    ))
    base = F.filter(F.split(F.coalesce(baseline_codes, F.lit("")), r"\|"),
                    lambda x: (x != "") & (x != "nan"))
    merged = F.array_distinct(F.concat(base, extra))
    return F.when(F.size(merged) == 0, F.array(F.lit("general_refresh_review"))).otherwise(merged)


def final_action(reasons: Column) -> Column:
    """First matching action for an array of final reason codes."""
    def has(code: str) -> Column:
        return F.array_contains(reasons, code)

    pressure = has("model_decline_risk") | has("declining_with_demand")
    return (F.when(has("thin_visible_page"), "expand_and_refresh")
            .when(has("ctr_review_candidate") & pressure, "refresh_and_review_ctr")
            .when(has("engagement_review_candidate") & pressure, "refresh_and_review_engagement")
            .when(has("model_decline_risk") | has("declining_with_demand") | has("stale_visible_page")
                  | has("visible_model_opportunity"), "refresh")
            .otherwise("monitor"))


def confidence_label(score: Column, p: Column, p80: float, p50: float, rules: RuleThresholds = RULES) -> Column:
    return (F.when((score >= F.lit(p80)) & (F.col("impressions_90d") >= rules.visible_impressions)
                   & (F.col("sessions_90d") >= rules.high_confidence_sessions)
                   & (p >= rules.model_opportunity_probability), "high")
            .when(score >= F.lit(p50), "medium")
            .otherwise("low"))


def blend_rules(queue: DataFrame, probability: str, rules: RuleThresholds = RULES,
                bucketing: Bucketing = DEFAULT_BUCKETING) -> DataFrame:
    """Blend, reasons, action, confidence and ``final_rank`` for a probability column.

    ``queue`` carries the baseline queue columns and ``probability``; a null
    probability counts as 0.
    """
    p = F.coalesce(F.col(probability).cast("double"), F.lit(0.0))
    stats = queue.agg(F.count(F.lit(1)), F.min("baseline_refresh_score"), F.max("baseline_refresh_score")).first()
    n, lo, hi = stats[0], stats[1], stats[2]
    blended = F.lit(100.0) * (F.lit(0.70) * p + F.lit(0.30) * minmax_scaled(F.col("baseline_refresh_score"), lo, hi))
    reasons = final_reasons(F.col("reason_codes"), p, rules)
    df = queue.withColumns({
        "_p": p,
        "final_refresh_score": clip(blended, 0.0, 100.0),
        "_final_reasons": reasons,
    }).withColumns({
        "final_reason_codes": F.array_join(F.col("_final_reasons"), "|"),
        "suggested_action": final_action(F.col("_final_reasons")),
    }).drop("_final_reasons")
    p80, p50 = exact_quantiles(df, "final_refresh_score", [0.8, 0.5], bucketing)
    df = df.withColumn("confidence", confidence_label(F.col("final_refresh_score"), F.col("_p"),
                                                      p80 if p80 is not None else 0.0,
                                                      p50 if p50 is not None else 0.0, rules)).drop("_p")
    return global_row_number(
        df, [desc("final_refresh_score"), desc("impressions_90d"), desc("sessions_90d"), asc("content_id")],
        "final_rank", bucketing, n)


def stand_in_probability(stale: Column, label: Column) -> Column:
    """A fixed, deterministic probability for checking the final rules without a model.

    It reads the label, so it only exercises the rules; it is never a score.
    """
    return (F.pmod(stale, F.lit(61)) + F.lit(20) * label).cast("double") / F.lit(100.0)
