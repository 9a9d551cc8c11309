-- Null count and rate of every daily column, per month and for the whole table.
WITH per_month AS (
  SELECT CAST(month AS VARCHAR) AS scope, count(*) AS rows,
    count(*) FILTER (WHERE report_date IS NULL) AS n_report_date,
    count(*) FILTER (WHERE client_hash_id IS NULL) AS n_client_hash_id,
    count(*) FILTER (WHERE content_hash_id IS NULL) AS n_content_hash_id,
    count(*) FILTER (WHERE gsc_impressions IS NULL) AS n_gsc_impressions,
    count(*) FILTER (WHERE gsc_clicks IS NULL) AS n_gsc_clicks,
    count(*) FILTER (WHERE gsc_avg_position IS NULL) AS n_gsc_avg_position,
    count(*) FILTER (WHERE sessions IS NULL) AS n_sessions,
    count(*) FILTER (WHERE pageviews IS NULL) AS n_pageviews,
    count(*) FILTER (WHERE users IS NULL) AS n_users,
    count(*) FILTER (WHERE engaged_sessions IS NULL) AS n_engaged_sessions,
    count(*) FILTER (WHERE scroll_events IS NULL) AS n_scroll_events,
    count(*) FILTER (WHERE sessions_ai IS NULL) AS n_sessions_ai,
    count(*) FILTER (WHERE gsc_data_available IS NULL) AS n_gsc_data_available,
    count(*) FILTER (WHERE ga4_data_available IS NULL) AS n_ga4_data_available,
    count(*) FILTER (WHERE month IS NULL) AS n_month
  FROM fact_content_daily
  GROUP BY month
),
scoped AS (
  SELECT * FROM per_month
  UNION ALL
  SELECT 'ALL', count(*),
    count(*) FILTER (WHERE report_date IS NULL) AS n_report_date,
    count(*) FILTER (WHERE client_hash_id IS NULL) AS n_client_hash_id,
    count(*) FILTER (WHERE content_hash_id IS NULL) AS n_content_hash_id,
    count(*) FILTER (WHERE gsc_impressions IS NULL) AS n_gsc_impressions,
    count(*) FILTER (WHERE gsc_clicks IS NULL) AS n_gsc_clicks,
    count(*) FILTER (WHERE gsc_avg_position IS NULL) AS n_gsc_avg_position,
    count(*) FILTER (WHERE sessions IS NULL) AS n_sessions,
    count(*) FILTER (WHERE pageviews IS NULL) AS n_pageviews,
    count(*) FILTER (WHERE users IS NULL) AS n_users,
    count(*) FILTER (WHERE engaged_sessions IS NULL) AS n_engaged_sessions,
    count(*) FILTER (WHERE scroll_events IS NULL) AS n_scroll_events,
    count(*) FILTER (WHERE sessions_ai IS NULL) AS n_sessions_ai,
    count(*) FILTER (WHERE gsc_data_available IS NULL) AS n_gsc_data_available,
    count(*) FILTER (WHERE ga4_data_available IS NULL) AS n_ga4_data_available,
    count(*) FILTER (WHERE month IS NULL) AS n_month
  FROM fact_content_daily
),
long AS (
  SELECT 'report_date' AS column_name, scope, rows, n_report_date AS null_rows FROM scoped
  UNION ALL SELECT 'client_hash_id' AS column_name, scope, rows, n_client_hash_id AS null_rows FROM scoped
  UNION ALL SELECT 'content_hash_id' AS column_name, scope, rows, n_content_hash_id AS null_rows FROM scoped
  UNION ALL SELECT 'gsc_impressions' AS column_name, scope, rows, n_gsc_impressions AS null_rows FROM scoped
  UNION ALL SELECT 'gsc_clicks' AS column_name, scope, rows, n_gsc_clicks AS null_rows FROM scoped
  UNION ALL SELECT 'gsc_avg_position' AS column_name, scope, rows, n_gsc_avg_position AS null_rows FROM scoped
  UNION ALL SELECT 'sessions' AS column_name, scope, rows, n_sessions AS null_rows FROM scoped
  UNION ALL SELECT 'pageviews' AS column_name, scope, rows, n_pageviews AS null_rows FROM scoped
  UNION ALL SELECT 'users' AS column_name, scope, rows, n_users AS null_rows FROM scoped
  UNION ALL SELECT 'engaged_sessions' AS column_name, scope, rows, n_engaged_sessions AS null_rows FROM scoped
  UNION ALL SELECT 'scroll_events' AS column_name, scope, rows, n_scroll_events AS null_rows FROM scoped
  UNION ALL SELECT 'sessions_ai' AS column_name, scope, rows, n_sessions_ai AS null_rows FROM scoped
  UNION ALL SELECT 'gsc_data_available' AS column_name, scope, rows, n_gsc_data_available AS null_rows FROM scoped
  UNION ALL SELECT 'ga4_data_available' AS column_name, scope, rows, n_ga4_data_available AS null_rows FROM scoped
  UNION ALL SELECT 'month' AS column_name, scope, rows, n_month AS null_rows FROM scoped
)
SELECT column_name, scope, rows::BIGINT AS rows, null_rows::BIGINT AS null_rows,
  CASE WHEN rows > 0 THEN null_rows::DOUBLE / rows END AS null_rate
FROM long
