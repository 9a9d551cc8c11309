-- Distinct daily rows without those that are restated, dated before their client's tracking or too fresh.
WITH deliveries AS (SELECT DISTINCT * REPLACE (strftime(report_date, '%Y-%m') AS month) FROM fact_content_daily),
versions AS (
  SELECT report_date, client_hash_id, content_hash_id FROM deliveries GROUP BY ALL HAVING count(*) = 1
)
SELECT report_date, client_hash_id, content_hash_id, gsc_impressions, gsc_clicks, gsc_avg_position, sessions, pageviews,
  users, engaged_sessions, scroll_events, sessions_ai, gsc_data_available, ga4_data_available, month
FROM deliveries JOIN versions USING (report_date, client_hash_id, content_hash_id)
LEFT JOIN dim_clients c USING (client_hash_id)
WHERE (c.gsc_data_start IS NULL OR report_date >= c.gsc_data_start)
  AND report_date <= (SELECT max(report_date) FROM fact_content_daily) - 3
