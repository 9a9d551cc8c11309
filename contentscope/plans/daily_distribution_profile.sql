-- Per numeric daily column: count, mean, sample deviation, extremes, exact percentiles, tail ratio.
WITH long AS (
  SELECT 'gsc_impressions' AS column_name, gsc_impressions::DOUBLE AS value FROM fact_content_daily
  UNION ALL SELECT 'gsc_clicks' AS column_name, gsc_clicks::DOUBLE AS value FROM fact_content_daily
  UNION ALL SELECT 'gsc_avg_position' AS column_name, gsc_avg_position::DOUBLE AS value FROM fact_content_daily
  UNION ALL SELECT 'sessions' AS column_name, sessions::DOUBLE AS value FROM fact_content_daily
  UNION ALL SELECT 'pageviews' AS column_name, pageviews::DOUBLE AS value FROM fact_content_daily
  UNION ALL SELECT 'users' AS column_name, users::DOUBLE AS value FROM fact_content_daily
  UNION ALL SELECT 'engaged_sessions' AS column_name, engaged_sessions::DOUBLE AS value FROM fact_content_daily
  UNION ALL SELECT 'scroll_events' AS column_name, scroll_events::DOUBLE AS value FROM fact_content_daily
  UNION ALL SELECT 'sessions_ai' AS column_name, sessions_ai::DOUBLE AS value FROM fact_content_daily
),
s AS (
  SELECT column_name, count(value) AS non_null, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90,
    quantile_cont(value, 0.99) AS p99, max(value) AS max
  FROM long GROUP BY column_name
)
SELECT column_name, non_null::BIGINT AS non_null, mean, stddev, min, p50, p90, p99, max,
  CASE WHEN p50 <> 0 THEN p99 / p50 END AS tail_ratio
FROM s
