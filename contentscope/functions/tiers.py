"""Tier buckets of a page: age, freshness, length, visibility and position.

Each tier is a ``when`` chain over one column, so tiers cost nothing beyond
the projection that computes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Age tiers by upper-inclusive day edges, with their order numbers.
AGE_TIERS = ((14, "0-14"), (30, "15-30"), (90, "31-90"), (180, "91-180"), (365, "181-365"))
AGE_TIER_LAST = "365+"

#: Freshness tiers by upper-inclusive days since the last update.
FRESHNESS_TIERS = ((30, "0-30"), (90, "31-90"), (180, "91-180"))
FRESHNESS_TIER_LAST = "181+"

#: Length tiers by lower-inclusive edges.
WORD_COUNT_TIERS = ((1000, "<1000"), (2000, "1000-2000"), (3500, "2000-3500"))
WORD_COUNT_TIER_LAST = "3500+"
CHAR_COUNT_TIERS = ((8000, "<8000"), (15000, "8000-15000"), (25000, "15000-25000"))
CHAR_COUNT_TIER_LAST = "25000+"

#: Impression tiers by lower-inclusive 90-day impressions above zero.
IMPRESSION_TIERS = ((30000, "excellent"), (3000, "good"), (300, "moderate"))

#: Position tiers by upper-inclusive average position.
POSITION_TIERS = ((3, "top_3"), (10, "page_1"), (20, "striking"), (50, "page_3_5"))


def _upper_inclusive(value: Column, pairs, last) -> Column:
    (edge, label), *rest = pairs
    expr = F.when(value <= edge, label)
    for edge, label in rest:
        expr = expr.when(value <= edge, label)
    return expr.otherwise(last)


def age_tier(age: Column) -> Column:
    return _upper_inclusive(age, AGE_TIERS, AGE_TIER_LAST)


def age_tier_order(age: Column) -> Column:
    orders = [(edge, i) for i, (edge, _) in enumerate(AGE_TIERS, start=1)]
    return _upper_inclusive(age, orders, len(AGE_TIERS) + 1).cast("int")


def freshness_tier(stale: Column) -> Column:
    expr = F.when(stale.isNull(), "never")
    for edge, label in FRESHNESS_TIERS:
        expr = expr.when(stale <= edge, label)
    return expr.otherwise(FRESHNESS_TIER_LAST)


def _lower_inclusive(value: Column, tiers: tuple, last: str) -> Column:
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for edge, label in tiers:
        expr = expr.when(value < edge, label)
    return expr.otherwise(last)


def word_count_tier(words: Column) -> Column:
    return _lower_inclusive(words, WORD_COUNT_TIERS, WORD_COUNT_TIER_LAST)


def char_count_tier(chars: Column) -> Column:
    return _lower_inclusive(chars, CHAR_COUNT_TIERS, CHAR_COUNT_TIER_LAST)


def impression_tier(impressions: Column, tracked: Column) -> Column:
    """``no_data`` when search is untracked; ``none`` for zero or no rows."""
    expr = F.when(~F.coalesce(tracked, F.lit(False)), "no_data")
    expr = expr.when(F.coalesce(impressions, F.lit(0)) <= 0, "none")
    for edge, label in IMPRESSION_TIERS:
        expr = expr.when(impressions >= edge, label)
    return expr.otherwise("low")


def position_tier(position: Column) -> Column:
    """``no_data`` when the position is 0 or absent; lower is better."""
    expr = F.when(position.isNull() | (position == 0), "no_data")
    for edge, label in POSITION_TIERS:
        expr = expr.when(position <= edge, label)
    return expr.otherwise("deep")
