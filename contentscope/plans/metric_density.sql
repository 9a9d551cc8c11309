-- Rows carrying each metric (value above 0).
SELECT 'gsc_impressions' AS metric, count(*)::BIGINT AS rows, count(*) FILTER (WHERE gsc_impressions > 0)::BIGINT AS positive_rows,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE gsc_impressions > 0))::DOUBLE / count(*) END AS share
FROM fact_content_daily
UNION ALL
SELECT 'gsc_clicks' AS metric, count(*)::BIGINT AS rows, count(*) FILTER (WHERE gsc_clicks > 0)::BIGINT AS positive_rows,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE gsc_clicks > 0))::DOUBLE / count(*) END AS share
FROM fact_content_daily
UNION ALL
SELECT 'sessions' AS metric, count(*)::BIGINT AS rows, count(*) FILTER (WHERE sessions > 0)::BIGINT AS positive_rows,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE sessions > 0))::DOUBLE / count(*) END AS share
FROM fact_content_daily
UNION ALL
SELECT 'pageviews' AS metric, count(*)::BIGINT AS rows, count(*) FILTER (WHERE pageviews > 0)::BIGINT AS positive_rows,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE pageviews > 0))::DOUBLE / count(*) END AS share
FROM fact_content_daily
UNION ALL
SELECT 'users' AS metric, count(*)::BIGINT AS rows, count(*) FILTER (WHERE users > 0)::BIGINT AS positive_rows,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE users > 0))::DOUBLE / count(*) END AS share
FROM fact_content_daily
UNION ALL
SELECT 'engaged_sessions' AS metric, count(*)::BIGINT AS rows, count(*) FILTER (WHERE engaged_sessions > 0)::BIGINT AS positive_rows,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE engaged_sessions > 0))::DOUBLE / count(*) END AS share
FROM fact_content_daily
UNION ALL
SELECT 'scroll_events' AS metric, count(*)::BIGINT AS rows, count(*) FILTER (WHERE scroll_events > 0)::BIGINT AS positive_rows,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE scroll_events > 0))::DOUBLE / count(*) END AS share
FROM fact_content_daily
UNION ALL
SELECT 'sessions_ai' AS metric, count(*)::BIGINT AS rows, count(*) FILTER (WHERE sessions_ai > 0)::BIGINT AS positive_rows,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE sessions_ai > 0))::DOUBLE / count(*) END AS share
FROM fact_content_daily
