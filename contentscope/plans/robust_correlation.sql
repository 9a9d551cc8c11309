-- Spearman (Pearson of average ranks) and Pearson of ln(1 + x) for four pairs.
WITH ranked AS (
  SELECT *,
    rank() OVER (ORDER BY search_volume) + (count(*) OVER (PARTITION BY search_volume) - 1) / 2::DOUBLE AS r_search_volume,
    rank() OVER (ORDER BY impressions_90d) + (count(*) OVER (PARTITION BY impressions_90d) - 1) / 2::DOUBLE AS r_impressions_90d,
    rank() OVER (ORDER BY avg_position) + (count(*) OVER (PARTITION BY avg_position) - 1) / 2::DOUBLE AS r_avg_position,
    rank() OVER (ORDER BY ctr) + (count(*) OVER (PARTITION BY ctr) - 1) / 2::DOUBLE AS r_ctr,
    rank() OVER (ORDER BY word_count) + (count(*) OVER (PARTITION BY word_count) - 1) / 2::DOUBLE AS r_word_count,
    rank() OVER (ORDER BY engagement_rate) + (count(*) OVER (PARTITION BY engagement_rate) - 1) / 2::DOUBLE AS r_engagement_rate,
    rank() OVER (ORDER BY days_since_last_update) + (count(*) OVER (PARTITION BY days_since_last_update) - 1) / 2::DOUBLE AS r_days_since_last_update,
    rank() OVER (ORDER BY clicks_90d) + (count(*) OVER (PARTITION BY clicks_90d) - 1) / 2::DOUBLE AS r_clicks_90d
  FROM prepared
),
pairs AS (
  SELECT 'search_volume' AS x, 'impressions_90d' AS y, r_search_volume AS rx, r_impressions_90d AS ry,
    ln(1 + search_volume) AS lx, ln(1 + impressions_90d) AS ly FROM ranked
  UNION ALL SELECT 'avg_position', 'ctr', r_avg_position, r_ctr, ln(1 + avg_position), ln(1 + ctr) FROM ranked
  UNION ALL SELECT 'word_count', 'engagement_rate', r_word_count, r_engagement_rate, ln(1 + word_count), ln(1 + engagement_rate) FROM ranked
  UNION ALL SELECT 'days_since_last_update', 'clicks_90d', r_days_since_last_update, r_clicks_90d,
    ln(1 + days_since_last_update), ln(1 + clicks_90d) FROM ranked
)
SELECT x, y, count(*)::BIGINT AS pairs,
  CASE WHEN stddev_pop(rx) * stddev_pop(ry) <> 0 THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS spearman,
  CASE WHEN stddev_pop(lx) * stddev_pop(ly) <> 0 THEN covar_pop(lx, ly) / (stddev_pop(lx) * stddev_pop(ly)) END AS pearson_log
FROM pairs
GROUP BY x, y
