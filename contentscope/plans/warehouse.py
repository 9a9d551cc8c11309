"""Jobs over the warehouse: daily facts, page and client dimensions, query mix.

Every job reads the tables under ``root`` and anchors its windows on the
latest report date of the daily fact (one scalar aggregate, then a literal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentscope.operators import (backtest, deliveries, drift, forecast, page_age, page_changes, topics, traffic_days,
                                    update_matches)
from contentscope.operators import warehouse as W
from contentscope.operators.cleaning import prepare_features
from contentscope.operators.diagnosis import diagnose
from contentscope.operators.scoring import baseline_queue
from contentscope.session import new_work_path
from contentscope.sources.sinks import read_months, store_and_reload, write_folders, write_metrics, write_month_partitions
from contentscope.sources.warehouse import latest_report_date, read_daily, read_table, read_warehouse


def _daily_and_end(spark: SparkSession, root: str):
    daily = read_daily(spark, root)
    return daily, latest_report_date(daily)


def warehouse_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Register the four warehouse tables under their names and count each one's rows."""
    tables = read_warehouse(spark, root, register=True)
    return W.table_counts({name: spark.table(name) for name in tables})


def client_roster(spark: SparkSession, root: str) -> DataFrame:
    """The ten clients with the earliest search tracking start."""
    return W.client_roster(read_table(spark, root, "dim_clients"))


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Clients with a year of search history before the latest client start."""
    return W.history_coverage(read_table(spark, root, "dim_clients"))


def momentum_features(spark: SparkSession, root: str) -> DataFrame:
    """Per page, last 30 days against the 30 before; stored once for reuse and read back."""
    daily, end = _daily_and_end(spark, root)
    return store_and_reload(spark, W.momentum_features(daily, end), new_work_path(spark, "momentum_features"))


def query_mix_features(spark: SparkSession, root: str) -> DataFrame:
    """Per page, diversity and concentration of its search queries."""
    return W.query_mix(read_table(spark, root, "fact_content_query"))


def momentum_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Momentum features with the query mix, labelled declining or not."""
    daily, end = _daily_and_end(spark, root)
    return W.momentum_training_table(W.momentum_features(daily, end),
                                     W.query_mix(read_table(spark, root, "fact_content_query")))


def page_90d_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per page, 90-day totals, active days and percentage rates."""
    daily, end = _daily_and_end(spark, root)
    return W.page_90d_rates(daily, end)


def page_trend_class(spark: SparkSession, root: str) -> DataFrame:
    """Per page, the impressions trend of the last 30 days against the 30 before."""
    daily, end = _daily_and_end(spark, root)
    return W.trend_class(daily, end)


def page_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Every page bucketed by age, freshness, length, visibility and position."""
    daily, end = _daily_and_end(spark, root)
    return W.page_tiers(read_table(spark, root, "dim_content"), read_table(spark, root, "dim_clients"),
                        W.page_90d_rates(daily, end), end)


def client_window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per page, 90-day totals that never reach back before the client's tracking start."""
    daily, end = _daily_and_end(spark, root)
    return W.client_window_totals(daily, read_table(spark, root, "dim_clients"), end)


def star_enriched_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every daily fact row with its page and client attributes."""
    return W.star_join(read_daily(spark, root), read_table(spark, root, "dim_content"),
                       read_table(spark, root, "dim_clients"))


def fresh_day_trim(spark: SparkSession, root: str) -> DataFrame:
    """The daily fact without its last three, still incomplete, report days."""
    daily, end = _daily_and_end(spark, root)
    return W.fresh_day_trim(daily, end, lag=3)


def daily_month_partitions(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """Store the daily fact by month, then read back only the chosen months (default: latest two)."""
    daily = read_daily(spark, root)
    path = new_work_path(spark, "daily_by_month")
    write_month_partitions(daily, path)
    chosen = months if months is not None else W.latest_months(daily, 2)
    return read_months(spark, path, chosen, schema=daily.schema).select(*W.DAILY_COLUMNS)


def weighted_ctr_by_type(spark: SparkSession, root: str) -> DataFrame:
    """CTR per content type as a ratio of sums over the last 90 days."""
    daily, end = _daily_and_end(spark, root)
    return W.weighted_ctr_by_type(daily, read_table(spark, root, "dim_content"), end)


def ai_referral_segments(spark: SparkSession, root: str) -> DataFrame:
    """Content segments ranked by their share of AI-referred sessions."""
    daily, end = _daily_and_end(spark, root)
    return W.ai_referral_segments(daily, read_table(spark, root, "dim_content"), end)


def daily_shape_features(spark: SparkSession, root: str) -> DataFrame:
    """Per page, position volatility and weekend share of impressions."""
    daily, end = _daily_and_end(spark, root)
    return W.daily_shape_features(daily, end)


def forward_window_labels(spark: SparkSession, root: str) -> DataFrame:
    """Features up to each cutoff, decline/growth/recovery labels strictly after it."""
    daily, end = _daily_and_end(spark, root)
    return W.forward_window_labels(daily, end, W.default_cutoffs(end))


def time_split_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Forward-window rows split into past training, gap and future test."""
    daily, end = _daily_and_end(spark, root)
    rows = W.forward_window_labels(daily, end, W.default_cutoffs(end)).persist()
    latest = rows.agg(F.max("cutoff_date")).first()[0]
    if latest is None:
        return rows.select(*W.PAGE_KEYS, "cutoff_date", F.lit("test").alias("split"))
    return W.time_split(rows, latest)


def page_snapshot_from_daily(spark: SparkSession, root: str) -> DataFrame:
    """The 44-column page snapshot built from daily facts and page metadata as of the latest report date."""
    daily, end = _daily_and_end(spark, root)
    return W.page_snapshot(daily, read_table(spark, root, "dim_content"), read_table(spark, root, "dim_clients"), end)


def decline_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Each page's drop classified as real, absorbed by a sibling, seasonal, click loss or noise."""
    daily, end = _daily_and_end(spark, root)
    return diagnose(daily, read_table(spark, root, "dim_content"), read_table(spark, root, "fact_content_query"), end)


def warehouse_refresh_queue(spark: SparkSession, root: str) -> DataFrame:
    """The baseline review queue computed from the warehouse itself.

    The page snapshot is rebuilt from the daily facts (one aggregation keyed
    by page), cleaned by the same preparation stage as an export and ranked by
    the same rules, so the queue covers every page of the content table
    without an intermediate export.
    """
    daily, end = _daily_and_end(spark, root)
    pages = W.page_snapshot(daily, read_table(spark, root, "dim_content"), read_table(spark, root, "dim_clients"), end)
    prepared = store_and_reload(spark, prepare_features(pages), new_work_path(spark, "warehouse_prepared"))
    return baseline_queue(prepared)


def clean_daily_fact(spark: SparkSession, root: str) -> DataFrame:
    """One trustworthy row per date, client and page of the raw daily deliveries.

    Writes two tables partitioned by month in one pass, ``clean=true`` and
    ``clean=false``: the fact, and the rows set aside with their reasons.
    """
    daily, end = _daily_and_end(spark, root)
    checked = deliveries.checked_daily(daily, read_table(spark, root, "dim_clients"), end)
    path = new_work_path(spark, "checked_daily")
    write_folders(checked.withColumn("clean", F.size("reasons") == 0), path, ("clean", "month"))
    stored = spark.read.schema(checked.schema.add("clean", "boolean")).parquet(path)
    return stored.where("clean").select(*W.DAILY_COLUMNS)


def unusual_traffic_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a visible page's impressions leapt or collapsed against its own recent weeks."""
    daily, end = _daily_and_end(spark, root)
    checked = deliveries.checked_daily(daily, read_table(spark, root, "dim_clients"), end)
    needed = checked.select("report_date", *W.PAGE_KEYS, "gsc_impressions", "reasons")
    return traffic_days.unusual_days(store_and_reload(spark, needed, new_work_path(spark, "checked_impressions")))


def monthly_input_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's model inputs shifted from the month before.

    The months so far are stored as bin counts. The newest one is added from its
    own rows, as it would be each month, and compared with the stored counts.
    """
    clean = clean_daily_fact(spark, root)
    newest = clean.agg(F.max("month")).first()[0]
    path = new_work_path(spark, "input_bins")
    for rows in (clean.where(F.col("month") < newest), clean.where(F.col("month") == newest)):
        counts = drift.bin_counts(rows)
        counts.write.mode("append").partitionBy("month").parquet(path)
    return drift.monthly_drift(spark.read.schema(counts.schema).parquet(path))


def snapshot_vs_daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """An exported page snapshot compared, field by field, with the same pages rebuilt from the daily facts."""
    daily, end = _daily_and_end(spark, root)
    tables = {name: read_table(spark, root, name) for name in ("linked_snapshot", "content_id_map", "dim_content", "dim_clients")}
    return deliveries.reconcile_snapshot(tables["linked_snapshot"], tables["content_id_map"], daily, tables["dim_content"],
                                         tables["dim_clients"], end)


def competing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Search queries for which several pages of one client compete."""
    return page_changes.competing_pages(read_table(spark, root, "fact_content_query"))


def page_month_history(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """Each page's traffic per month beside the month before and the same month a year earlier."""
    return page_changes.page_month_history(read_daily(spark, root), months)


def update_followup(spark: SparkSession, root: str) -> DataFrame:
    """How updated pages' impressions moved compared with those of their client's other pages."""
    daily = read_daily(spark, root)
    start, end = daily.agg(F.min("report_date"), F.max("report_date")).first()
    return page_changes.update_followup(read_table(spark, root, "dim_content"), read_table(spark, root, "dim_clients"),
                                        daily, start, end)


def page_topic_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each client's pages that serve the same topic, with the page that leads it."""
    return topics.page_topics(read_table(spark, root, "dim_content"), read_table(spark, root, "fact_content_query"))


def updated_page_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each updated page beside the most similar page that wasn't updated, and what followed for both."""
    daily = read_daily(spark, root)
    start, end = daily.agg(F.min("report_date"), F.max("report_date")).first()
    return update_matches.updated_page_matches(read_table(spark, root, "dim_content"), read_table(spark, root, "dim_clients"),
                                               daily, start, end)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each visible page's search impressions over the next four weeks, with such forecasts for past dates.

    The errors of the past forecasts, and of repeating the last four weeks, are stored as metrics.
    """
    clean = clean_daily_fact(spark, root)
    found = forecast.demand_forecast(clean, clean.agg(F.max("report_date")).first()[0])
    found = store_and_reload(spark, found, new_work_path(spark, "demand_forecast"))
    write_metrics(forecast.forecast_errors(found), new_work_path(spark, "demand_forecast_errors"))
    return found


def page_age_curve(spark: SparkSession, root: str) -> DataFrame:
    """How a page's search traffic grows and fades with age, per content type."""
    clean = clean_daily_fact(spark, root)
    return page_age.page_age_curve(clean, read_table(spark, root, "dim_content"), clean.agg(F.max("report_date")).first()[0])


def queue_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether the rule-based queue, built on past dates, put the pages first that declined afterwards."""
    daily, end = _daily_and_end(spark, root)
    return backtest.queue_backtest(daily, read_table(spark, root, "dim_content"), end)
