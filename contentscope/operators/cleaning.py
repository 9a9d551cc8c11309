"""Stage 1: turn the raw page snapshot export into typed, eligible, labelled rows.

The export is all text. Cleaning conforms the schema by name, parses numbers
(junk, NaN and infinities become null, then 0), fills categories, keeps
eligible pages, takes the first export line per page and adds the label and
derived features. Everything is a column expression or a keyed aggregation,
so the stage is one scan, one shuffle on ``content_id`` and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentscope.functions.numbers import parse_count_sql, parse_decimal_sql

#: Columns the export must carry; cleaning fails naming any that are absent.
REQUIRED_COLUMNS = ("content_id", "client_id", "impressions_90d", "sessions_90d",
                    "content_age_days", "trend_direction")

#: Whole-number snapshot columns, in output order.
COUNT_COLUMNS = (
    "search_volume", "word_count", "char_count", "content_age_days", "days_since_last_update",
    "impressions_90d", "clicks_90d", "pageviews_90d", "sessions_90d", "users_90d",
    "engaged_sessions_90d", "ai_sessions_90d", "scroll_events_90d", "days_with_impressions",
    "days_with_sessions", "impressions_last_30d", "clicks_last_30d", "sessions_last_30d",
    "impressions_prev_30d", "clicks_prev_30d", "sessions_prev_30d", "age_tier_order",
)

#: Fractional snapshot columns (rates are x100), in output order.
RATE_COLUMNS = ("competition", "cpc", "ctr", "engagement_rate", "scroll_rate", "ai_traffic_pct",
                "avg_position", "trend_pct")

NUMERIC_COLUMNS = COUNT_COLUMNS + RATE_COLUMNS

#: Text columns; null, empty and 'nan' become 'unknown'.
CATEGORY_COLUMNS = ("competition_level", "content_type", "main_intent", "provider_used", "model_used",
                    "age_tier", "freshness_tier", "word_count_tier", "char_count_tier",
                    "impression_tier", "position_tier", "trend_direction")

#: Columns added by feature preparation, in output order.
DERIVED_COLUMNS = ("is_declining_label", "log_impressions_90d", "log_clicks_90d", "log_sessions_90d",
                   "log_ai_sessions_90d", "has_clicks", "has_ai_sessions", "measurable_opportunity")

PREPARED_COLUMNS = (("content_id", "client_id") + COUNT_COLUMNS + RATE_COLUMNS + CATEGORY_COLUMNS
                    + ("source_row",) + DERIVED_COLUMNS)


class MissingColumnsError(ValueError):
    """The input lacks required columns."""


def conform_schema(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail naming absent required columns; add absent optional ones as null text.

    Absent numeric columns then fill to 0 and absent categories to 'unknown'.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    absent = [c for c in NUMERIC_COLUMNS + CATEGORY_COLUMNS if c not in df.columns]
    if absent:
        df = df.withColumns({c: F.lit(None).cast("string") for c in absent})
    if "source_row" not in df.columns:
        df = df.withColumn("source_row", F.monotonically_increasing_id())
    return df


def parsed_numbers(df: DataFrame) -> dict[str, Column]:
    """Raw numeric text parsed: unparseable, NaN or infinite values are null; counts keep the integer part."""
    return {c: F.expr(parse_count_sql(c) if c in COUNT_COLUMNS else parse_decimal_sql(c)) for c in NUMERIC_COLUMNS}


#: Text values read as true by ``coerce_boolean`` (after lower-casing).
TRUE_TOKENS = ("true", "1", "yes", "y")

#: Snapshot columns holding yes/no text; the export has none today.
BOOLEAN_COLUMNS: tuple[str, ...] = ()


def coerce_boolean(c: Column) -> Column:
    """True when the lower-cased text is one of ``TRUE_TOKENS``; anything else, null included, is false."""
    return F.coalesce(F.lower(c.cast("string")).isin(*TRUE_TOKENS), F.lit(False))


def fill_category_sql(name: str) -> str:
    """Null, empty or exactly 'nan' become 'unknown'; nothing is trimmed."""
    return f"CASE WHEN `{name}` IS NULL OR `{name}` IN ('', 'nan') THEN 'unknown' ELSE CAST(`{name}` AS STRING) END"


def clean_types(df: DataFrame) -> DataFrame:
    """Numbers parsed and zero-filled (counts as longs), categories filled: one projection."""
    exprs, kinds = {}, dict(df.dtypes)
    for c in NUMERIC_COLUMNS:
        parse = parse_count_sql if c in COUNT_COLUMNS else parse_decimal_sql
        parsed = parse(c, is_text=kinds[c] == "string")
        exprs[c] = F.expr(f"coalesce({parsed}, CAST(0 AS {parsed_type(c).upper()}))")
    exprs.update({c: F.expr(fill_category_sql(c)) for c in CATEGORY_COLUMNS})
    exprs.update({c: coerce_boolean(F.col(c)) for c in BOOLEAN_COLUMNS if c in df.columns})
    exprs["source_row"] = F.expr("CAST(source_row AS BIGINT)")
    return df.withColumns(exprs)


def parsed_type(c: str) -> str:
    return "bigint" if c in COUNT_COLUMNS else "double"


def filter_eligible(df: DataFrame, min_age_days: int = 90) -> DataFrame:
    """Pages with search impressions and at least ``min_age_days`` of age."""
    return df.where((F.col("impressions_90d") > 0) & (F.col("content_age_days") >= min_age_days))


def filter_volume(df: DataFrame, min_impressions: int | None = 100, require_clicks: bool = False) -> DataFrame:
    """Volume floors for analyses: impressions at or above a floor, and/or impressions and clicks both above 0."""
    cond = F.lit(True)
    if min_impressions is not None:
        cond = cond & (F.col("impressions_90d") >= min_impressions)
    if require_clicks:
        cond = cond & (F.col("impressions_90d") > 0) & (F.col("clicks_90d") > 0)
    return df.where(cond)


def dedup_first(df: DataFrame, key: str = "content_id", order: str = "source_row") -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order`` value.

    A keyed ``min_by`` aggregate: partial aggregation runs before the shuffle,
    and unlike ``dropDuplicates`` the kept row is deterministic.
    """
    others = [c for c in df.columns if c != key]
    kept = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return kept.select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def decline_label(trend: Column) -> Column:
    """1 when the lower-cased trend direction is 'down', else 0."""
    return F.coalesce((F.lower(trend) == "down").cast("int"), F.lit(0))


def add_features(df: DataFrame) -> DataFrame:
    """Label, log features and activity flags."""
    return df.withColumns({
        "is_declining_label": decline_label(F.col("trend_direction")),
        "log_impressions_90d": F.log1p(F.col("impressions_90d").cast("double")),
        "log_clicks_90d": F.log1p(F.col("clicks_90d").cast("double")),
        "log_sessions_90d": F.log1p(F.col("sessions_90d").cast("double")),
        "log_ai_sessions_90d": F.log1p(F.col("ai_sessions_90d").cast("double")),
        "has_clicks": (F.col("clicks_90d") > 0).cast("int"),
        "has_ai_sessions": (F.col("ai_sessions_90d") > 0).cast("int"),
        "measurable_opportunity": ((F.col("impressions_90d") >= 100) & (F.col("sessions_90d") > 0)).cast("int"),
    })


def prepare_features(snapshot: DataFrame) -> DataFrame:
    """The full cleaning stage: one typed, eligible, labelled row per page."""
    df = conform_schema(snapshot)
    df = clean_types(df)
    df = filter_eligible(df)
    df = dedup_first(df.select(*[c for c in PREPARED_COLUMNS if c not in DERIVED_COLUMNS]))
    return add_features(df).select(*PREPARED_COLUMNS)
