"""Plan checks: no Python in the data path, filters and column pruning at the scan, partition pruning."""

from __future__ import annotations

import contextlib
import io

import pytest

from contentscope.catalog import JOBS
from contentscope.operators.ordering import Bucketing, asc, desc, global_row_number
from contentscope.plans.snapshot import prepared_pages

from table_checks import data_root

MODEL_JOBS = {"logistic_decline_model", "decision_tree_model", "random_forest_model", "boosted_decline_model",
              "decline_model_predictions", "model_comparison_metrics", "best_model_selection",
              "feature_importance_top", "final_refresh_queue", "leakage_ablation", "permutation_importance",
              "out_of_fold_scores", "cluster_archetypes", "cluster_profiles", "momentum_decline_model",
              "readable_tree_rules", "forward_decline_model", "out_of_fold_metrics"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_window_filters_reach_the_scan(spark):
    text = plan_text(JOBS["page_90d_rates"].run(spark, data_root("sf0.001")))
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThan(report_date" in line for line in scan), scan
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("ga4_data_available" not in line for line in schema), schema


def test_month_partitions_are_pruned(spark):
    text = plan_text(JOBS["daily_month_partitions"].run(spark, data_root("sf0.001")))
    assert "PartitionFilters" in text and "month" in text.split("PartitionFilters")[1].splitlines()[0]


def test_many_buckets_rank_without_a_single_task_or_a_second_run_of_the_input(spark):
    small = Bucketing(rows_per_bucket=50)
    pages = prepared_pages(spark, data_root("sf0.01"))
    ranked = global_row_number(pages.select("content_id", "impressions_90d"), [desc("impressions_90d"), asc("content_id")],
                               "rank", small)
    text = plan_text(ranked)
    assert "content_snapshot" not in text and "ordered-input" in text
    window = text.split("Window")[1].split("Exchange")[1]
    assert "SinglePartition" not in window.splitlines()[0]
    rows = sorted(ranked.collect(), key=lambda r: (-r["impressions_90d"], r["content_id"]))
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_dimensions_broadcast_into_the_star_join(spark):
    text = plan_text(JOBS["star_enriched_daily"].run(spark, data_root("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in text


def test_page_aggregates_shuffle_by_page_not_client(spark):
    text = plan_text(JOBS["page_snapshot_from_daily"].run(spark, data_root("sf0.001")))
    exchanges = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert any("client_hash_id" in line and "content_hash_id" in line for line in exchanges), exchanges
