"""Jobs that explore the page snapshot: signals, correlations, contrasts and group statistics.

Exploratory jobs read the raw export lines (numbers parsed, nothing filled,
no dedup); jobs about the modelling data read the prepared pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentscope.operators import signals as G
from contentscope.operators.metrics import base_rate as _base_rate
from contentscope.operators.metrics import precision_at_k
from contentscope.operators.splits import client_folds, client_holdout, stratified_split
from contentscope.plans.snapshot import prepared_pages, read_snapshot


def raw_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Raw export lines with numeric text parsed."""
    return G.raw_lines(read_snapshot(spark, root))


def search_volume_traffic_corr(spark: SparkSession, root: str) -> DataFrame:
    """Does keyword search volume track the impressions a page gets? Pearson r, all lines and visible lines."""
    return G.volume_traffic_corr(raw_snapshot(spark, root))


def ctr_by_position_tier(spark: SparkSession, root: str) -> DataFrame:
    """Mean CTR per search position tier for visible lines, ranked: the CTR cliff."""
    return G.ctr_by_position_tier(raw_snapshot(spark, root))


def ctr_by_tier_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean CTR per position tier and content type, to compare types at the same position."""
    return G.mean_ctr_by(raw_snapshot(spark, root), ["position_tier", "content_type"])


def median_words_by_trend(spark: SparkSession, root: str) -> DataFrame:
    """Exact median word count per trend direction text."""
    return G.median_by(raw_snapshot(spark, root), "trend_direction", "word_count")


def active_decline_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Among lines with real traffic: how many decline, and are declining pages staler?"""
    return G.active_decline_contrast(raw_snapshot(spark, root))


def hand_rule_precision(spark: SparkSession, root: str) -> DataFrame:
    """Precision at 20, 50 and 100 of the hand rule 'stale and visible' over raw lines."""
    scored = G.with_hand_rule(raw_snapshot(spark, root))
    return precision_at_k(scored, "label", "rule_score", (20, 50, 100), tie="source_row")


def base_rate(spark: SparkSession, root: str) -> DataFrame:
    """Positive rate of the decline label and the accuracy of always guessing the majority."""
    return _base_rate(prepared_pages(spark, root), "is_declining_label")


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pages, clients and label values of the prepared data."""
    return G.distinct_counts(prepared_pages(spark, root))


def trend_direction_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of prepared pages in each trend direction."""
    return G.value_shares(prepared_pages(spark, root), "trend_direction")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights for the decline label."""
    return G.class_weights(prepared_pages(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """The model numerics centred and scaled by their population deviation."""
    prepared = prepared_pages(spark, root)
    z = G.standardize(prepared, G.MODEL_NUMERICS)
    return z.select("content_id", *[f"z_{c}" for c in G.MODEL_NUMERICS])


def robust_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Rank and log-scale correlations that resist heavy tails."""
    return G.robust_correlation(prepared_pages(spark, root))


def ctr_gap_queue(spark: SparkSession, root: str) -> DataFrame:
    """Visible pages ranked by clicks lost against their position tier's typical CTR."""
    return G.ctr_gap_queue(prepared_pages(spark, root))


def click_engagement_queue(spark: SparkSession, root: str) -> DataFrame:
    """Visible pages that win fewer clicks or less engagement than their position tier, with reasons and an action."""
    return G.click_engagement_queue(prepared_pages(spark, root))


def signal_cross_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Whether popular claims about pages hold within each content type."""
    return G.signal_cross_cuts(prepared_pages(spark, root))


def client_kfold_assignment(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Client-disjoint folds for out-of-fold validation."""
    return client_folds(prepared_pages(spark, root), k, seed=seed).select("content_id", "client_id", "fold")


def client_group_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Train/test assignment with no client on both sides."""
    return client_holdout(prepared_pages(spark, root)).select("content_id", "client_id", "split", "scheme")


def stratified_holdout(spark: SparkSession, root: str, frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Class-proportional train/test split of prepared pages."""
    return stratified_split(prepared_pages(spark, root), "is_declining_label", "content_id", frac, seed).select(
        "content_id", "is_declining_label", "split")


def signal_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Whether claimed signals hold on the prepared pages: bucket tables, effect sizes and verdicts."""
    return G.signal_verdicts(prepared_pages(spark, root))
