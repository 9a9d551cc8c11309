-- Per page: 90-day totals, active days and rates rounded half up.
WITH w AS (
  SELECT f.* FROM fact_content_daily f CROSS JOIN (SELECT max(report_date) AS end_date FROM fact_content_daily) e
  WHERE f.report_date > e.end_date - 90
),
t AS (
  SELECT client_hash_id, content_hash_id,
    CAST(coalesce(sum(gsc_impressions), 0) AS BIGINT) AS impressions_90d,
    CAST(coalesce(sum(gsc_clicks), 0) AS BIGINT) AS clicks_90d,
    CAST(coalesce(sum(sessions), 0) AS BIGINT) AS sessions_90d,
    CAST(coalesce(sum(pageviews), 0) AS BIGINT) AS pageviews_90d,
    CAST(coalesce(sum(engaged_sessions), 0) AS BIGINT) AS engaged_sessions_90d,
    CAST(coalesce(sum(scroll_events), 0) AS BIGINT) AS scroll_events_90d,
    CAST(coalesce(sum(sessions_ai), 0) AS BIGINT) AS ai_sessions_90d,
    count(DISTINCT report_date) FILTER (WHERE gsc_impressions > 0) AS days_with_impressions,
    count(DISTINCT report_date) FILTER (WHERE sessions > 0) AS days_with_sessions,
    sum(CAST(round(gsc_avg_position * 10000) AS BIGINT)) AS pos_sum,
    count(gsc_avg_position) AS pos_n
  FROM w GROUP BY client_hash_id, content_hash_id
)
SELECT client_hash_id, content_hash_id, impressions_90d, clicks_90d, sessions_90d, pageviews_90d,
  engaged_sessions_90d, scroll_events_90d, ai_sessions_90d, days_with_impressions, days_with_sessions,
  CASE WHEN impressions_90d = 0 THEN NULL
       ELSE floor(100::DOUBLE * clicks_90d / impressions_90d * 100::DOUBLE + 0.5::DOUBLE) / 100::DOUBLE END AS ctr,
  CASE WHEN sessions_90d = 0 THEN NULL
       ELSE floor(100::DOUBLE * engaged_sessions_90d / sessions_90d * 100::DOUBLE + 0.5::DOUBLE) / 100::DOUBLE END AS engagement_rate,
  CASE WHEN pageviews_90d = 0 THEN NULL
       ELSE floor(100::DOUBLE * scroll_events_90d / pageviews_90d * 100::DOUBLE + 0.5::DOUBLE) / 100::DOUBLE END AS scroll_rate,
  CASE WHEN sessions_90d = 0 THEN NULL
       ELSE floor(100::DOUBLE * ai_sessions_90d / sessions_90d * 100::DOUBLE + 0.5::DOUBLE) / 100::DOUBLE END AS ai_traffic_pct,
  CASE WHEN pos_n > 0 THEN floor((pos_sum + 500 * pos_n) / (1000 * pos_n)) / 10::DOUBLE ELSE 0::DOUBLE END AS avg_position
FROM t
