-- Headline numbers of the final queue under the stand-in probability.
SELECT count(*)::BIGINT AS rows, coalesce(avg(is_declining_label::DOUBLE), 0::DOUBLE) AS positive_rate,
  quantile_cont(final_refresh_score, 0.8) AS p80_score, quantile_cont(final_refresh_score, 0.5) AS p50_score,
  max(final_refresh_score) AS top_score, count(*) FILTER (WHERE confidence = 'high')::BIGINT AS high_confidence
FROM final_rules
