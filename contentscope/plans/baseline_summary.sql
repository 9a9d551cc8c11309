-- Rows, top and median score and the top-50 positive rate of the baseline queue.
SELECT count(*)::BIGINT AS rows, max(baseline_refresh_score) AS top_score,
  quantile_cont(baseline_refresh_score, 0.5) AS median_score,
  avg(is_declining_label::DOUBLE) FILTER (WHERE baseline_rank <= 50) AS top50_positive_rate
FROM baseline
