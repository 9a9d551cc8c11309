"""The catalog of jobs: each job's name, its function of (session, table folder) and its reference SQL.

Used by the command line (``python -m contentscope``) and by the tests. A
job's SQL, where it has one, states exactly what the job returns, written for
DuckDB over the same tables registered as views under their own names.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from contentscope.plans import audits, evaluation, models, signals, snapshot, warehouse
from contentscope.plans import sql as S


@dataclass(frozen=True)
class Job:
    name: str
    run: Callable[[SparkSession, str], DataFrame]
    reference_sql: Callable[[], str] | None = None

    @property
    def description(self) -> str:
        return (self.run.__doc__ or "").strip().splitlines()[0] if self.run.__doc__ else ""


JOBS: dict[str, Job] = {job.name: job for job in (
    Job("prepare_snapshot_features", snapshot.prepare_snapshot_features, lambda: S.prepared_sql()),
    Job("baseline_refresh_queue", snapshot.baseline_refresh_queue, lambda: S.baseline_sql()),
    Job("label_summary", snapshot.label_summary, lambda: S.prepared_query("label_summary")),
    Job("warehouse_table_counts", warehouse.warehouse_table_counts, lambda: S.warehouse_sql("warehouse_table_counts")),
    Job("client_roster", warehouse.client_roster, lambda: S.warehouse_sql("client_roster")),
    Job("history_coverage", warehouse.history_coverage, lambda: S.warehouse_sql("history_coverage")),
    Job("momentum_features", warehouse.momentum_features, lambda: S.warehouse_sql("momentum_features")),
    Job("query_mix_features", warehouse.query_mix_features, lambda: S.warehouse_sql("query_mix_features")),
    Job("momentum_training_table", warehouse.momentum_training_table, lambda: S.warehouse_sql("momentum_training_table")),
    Job("page_90d_rates", warehouse.page_90d_rates, lambda: S.warehouse_sql("page_90d_rates")),
    Job("page_trend_class", warehouse.page_trend_class, lambda: S.warehouse_sql("page_trend_class")),
    Job("page_tiers", warehouse.page_tiers, lambda: S.warehouse_sql("page_tiers")),
    Job("client_window_totals", warehouse.client_window_totals, lambda: S.warehouse_sql("client_window_totals")),
    Job("star_enriched_daily", warehouse.star_enriched_daily, lambda: S.warehouse_sql("star_enriched_daily")),
    Job("fresh_day_trim", warehouse.fresh_day_trim, lambda: S.warehouse_sql("fresh_day_trim")),
    Job("daily_month_partitions", warehouse.daily_month_partitions, lambda: S.warehouse_sql("daily_month_partitions")),
    Job("weighted_ctr_by_type", warehouse.weighted_ctr_by_type, lambda: S.warehouse_sql("weighted_ctr_by_type")),
    Job("ai_referral_segments", warehouse.ai_referral_segments, lambda: S.warehouse_sql("ai_referral_segments")),
    Job("daily_shape_features", warehouse.daily_shape_features, lambda: S.warehouse_sql("daily_shape_features")),
    Job("forward_window_labels", warehouse.forward_window_labels, lambda: S.warehouse_sql("forward_window_labels")),
    Job("time_split_cutoffs", warehouse.time_split_cutoffs, lambda: S.warehouse_sql("time_split_cutoffs")),
    Job("page_snapshot_from_daily", warehouse.page_snapshot_from_daily, None),
    Job("decline_diagnosis", warehouse.decline_diagnosis, None),
    Job("warehouse_refresh_queue", warehouse.warehouse_refresh_queue, None),
    Job("signal_verdict", signals.signal_verdict, None),
    Job("search_volume_traffic_corr", signals.search_volume_traffic_corr, lambda: S.over_raw("search_volume_traffic_corr")),
    Job("ctr_by_position_tier", signals.ctr_by_position_tier, lambda: S.over_raw("ctr_by_position_tier")),
    Job("ctr_by_tier_and_type", signals.ctr_by_tier_and_type, lambda: S.over_raw("ctr_by_tier_and_type")),
    Job("median_words_by_trend", signals.median_words_by_trend, lambda: S.over_raw("median_words_by_trend")),
    Job("active_decline_contrast", signals.active_decline_contrast, lambda: S.over_raw("active_decline_contrast")),
    Job("hand_rule_precision", signals.hand_rule_precision, lambda: S.over_raw("hand_rule_precision")),
    Job("base_rate", signals.base_rate, lambda: S.prepared_query("base_rate")),
    Job("distinct_counts", signals.distinct_counts, lambda: S.prepared_query("distinct_counts")),
    Job("trend_direction_shares", signals.trend_direction_shares, lambda: S.prepared_query("trend_direction_shares")),
    Job("class_weights", signals.class_weights, lambda: S.prepared_query("class_weights")),
    Job("standardize_features", signals.standardize_features, lambda: S.prepared_query("standardize_features")),
    Job("robust_correlation", signals.robust_correlation, lambda: S.prepared_query("robust_correlation")),
    Job("ctr_gap_queue", signals.ctr_gap_queue, lambda: S.prepared_query("ctr_gap_queue")),
    Job("client_kfold_assignment", signals.client_kfold_assignment, lambda: S.prepared_query("client_kfold_assignment")),
    Job("client_group_holdout", signals.client_group_holdout, lambda: S.prepared_query("client_group_holdout")),
    Job("stratified_holdout", signals.stratified_holdout, lambda: S.prepared_query("stratified_holdout")),
    Job("snapshot_grain_violations", audits.snapshot_grain_violations, lambda: S.table_query("snapshot_grain_violations")),
    Job("snapshot_missing_flags", audits.snapshot_missing_flags, lambda: S.table_query("snapshot_missing_flags")),
    Job("daily_grain_violations", audits.daily_grain_violations, lambda: S.table_query("daily_grain_violations")),
    Job("daily_missingness", audits.daily_missingness, lambda: S.table_query("daily_missingness")),
    Job("client_date_coverage", audits.client_date_coverage, lambda: S.table_query("client_date_coverage")),
    Job("metric_density", audits.metric_density, lambda: S.table_query("metric_density")),
    Job("reconcile_query_totals", audits.reconcile_query_totals, lambda: S.table_query("reconcile_query_totals")),
    Job("daily_distribution_profile", audits.daily_distribution_profile, lambda: S.table_query("daily_distribution_profile")),
    Job("cross_client_key_overlap", audits.cross_client_key_overlap, lambda: S.table_query("cross_client_key_overlap")),
    Job("analytics_flag_consistency", audits.analytics_flag_consistency, lambda: S.table_query("analytics_flag_consistency")),
    Job("holdout_key_overlap", audits.holdout_key_overlap, lambda: S.table_query("holdout_key_overlap")),
    Job("baseline_precision_at_k", evaluation.baseline_precision_at_k, lambda: S.baseline_query("baseline_precision_at_k")),
    Job("baseline_threshold_metrics", evaluation.baseline_threshold_metrics, lambda: S.baseline_query("baseline_threshold_metrics")),
    Job("baseline_roc_auc", evaluation.baseline_roc_auc, lambda: S.baseline_query("baseline_roc_auc")),
    Job("baseline_average_precision", evaluation.baseline_average_precision, lambda: S.baseline_query("baseline_average_precision")),
    Job("baseline_class_report", evaluation.baseline_class_report, lambda: S.baseline_query("baseline_class_report")),
    Job("threshold_sweep", evaluation.threshold_sweep, lambda: S.baseline_query("threshold_sweep")),
    Job("calibration_table", evaluation.calibration_table, lambda: S.baseline_query("calibration_table")),
    Job("error_slices", evaluation.error_slices, lambda: S.baseline_query("error_slices")),
    Job("queue_value_counts", evaluation.queue_value_counts, lambda: S.baseline_query("queue_value_counts")),
    Job("reason_code_counts", evaluation.reason_code_counts, lambda: S.baseline_query("reason_code_counts")),
    Job("baseline_summary", evaluation.baseline_summary, lambda: S.baseline_query("baseline_summary")),
    Job("final_queue_rules", evaluation.final_queue_rules, lambda: S.final_rules_query("final_queue_rules")),
    Job("queue_preview", evaluation.queue_preview, lambda: S.final_rules_query("queue_preview")),
    Job("final_queue_counts", evaluation.final_queue_counts, lambda: S.final_rules_query("final_queue_counts")),
    Job("queue_summary", evaluation.queue_summary, lambda: S.final_rules_query("queue_summary")),
    Job("feature_matrix_encoding", models.feature_matrix_encoding, lambda: S.prepared_query("feature_matrix_encoding")),
    Job("logistic_decline_model", models.logistic_decline_model, None),
    Job("decision_tree_model", models.decision_tree_model, None),
    Job("random_forest_model", models.random_forest_model, None),
    Job("boosted_decline_model", models.boosted_decline_model, None),
    Job("decline_model_predictions", models.decline_model_predictions, None),
    Job("model_comparison_metrics", models.model_comparison_metrics, None),
    Job("best_model_selection", models.best_model_selection, None),
    Job("feature_importance_top", models.feature_importance_top, None),
    Job("final_refresh_queue", models.final_refresh_queue, None),
    Job("readable_tree_rules", models.readable_tree_rules, None),
    Job("leakage_ablation", models.leakage_ablation, None),
    Job("permutation_importance", models.permutation_importance, None),
    Job("out_of_fold_scores", models.out_of_fold_scores, None),
    Job("calibrated_decline_probability", models.calibrated_decline_probability),
    Job("model_difference_interval", models.model_difference_interval),
    Job("out_of_fold_metrics", models.out_of_fold_metrics, None),
    Job("cluster_archetypes", models.cluster_archetypes, None),
    Job("cluster_profiles", models.cluster_profiles, None),
    Job("clean_daily_fact", warehouse.clean_daily_fact, lambda: S.warehouse_sql("clean_daily_fact")),
    Job("snapshot_vs_daily_reconciliation", warehouse.snapshot_vs_daily_reconciliation, lambda: S.warehouse_sql("snapshot_vs_daily_reconciliation")),
    Job("unusual_traffic_days", warehouse.unusual_traffic_days, lambda: S.warehouse_sql("unusual_traffic_days")),
    Job("monthly_input_drift", warehouse.monthly_input_drift, lambda: S.warehouse_sql("monthly_input_drift")),
    Job("competing_pages", warehouse.competing_pages, lambda: S.warehouse_sql("competing_pages")),
    Job("page_month_history", warehouse.page_month_history, lambda: S.warehouse_sql("page_month_history")),
    Job("update_followup", warehouse.update_followup, lambda: S.warehouse_sql("update_followup")),
    Job("page_topic_groups", warehouse.page_topic_groups, lambda: S.warehouse_sql("page_topic_groups")),
    Job("updated_page_matches", warehouse.updated_page_matches, lambda: S.warehouse_sql("updated_page_matches")),
    Job("demand_forecast", warehouse.demand_forecast),
    Job("queue_backtest", warehouse.queue_backtest, lambda: S.warehouse_sql("queue_backtest")),
    Job("page_age_curve", warehouse.page_age_curve, lambda: S.warehouse_sql("page_age_curve")),
    Job("click_engagement_queue", signals.click_engagement_queue, lambda: S.prepared_query("click_engagement_queue")),
    Job("signal_cross_cuts", signals.signal_cross_cuts, lambda: S.prepared_query("signal_cross_cuts")),
    Job("future_risk_queue", models.future_risk_queue),
    Job("archetype_playbook", models.archetype_playbook),
    Job("worst_model_errors", models.worst_model_errors),
    Job("forward_decline_model", models.forward_decline_model),
    Job("momentum_decline_model", models.momentum_decline_model, None),
)}
