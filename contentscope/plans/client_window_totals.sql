-- Per page: 90-day totals over a window that never starts before the client's tracking start.
WITH e AS (SELECT max(report_date) AS end_date FROM fact_content_daily),
r AS (
  SELECT f.client_hash_id, f.content_hash_id, f.report_date, f.gsc_impressions, f.gsc_clicks, f.sessions, e.end_date,
    greatest(e.end_date - 89, coalesce(c.gsc_data_start, e.end_date - 89)) AS window_start
  FROM fact_content_daily f CROSS JOIN e
  LEFT JOIN dim_clients c ON f.client_hash_id = c.client_hash_id
)
SELECT client_hash_id, content_hash_id, window_start,
  CAST(end_date - window_start + 1 AS INTEGER) AS window_days,
  CAST(sum(gsc_impressions) AS BIGINT) AS impressions,
  CAST(sum(gsc_clicks) AS BIGINT) AS clicks,
  CAST(sum(sessions) AS BIGINT) AS sessions
FROM r
WHERE report_date >= window_start AND report_date <= end_date
GROUP BY client_hash_id, content_hash_id, window_start, end_date
