-- Daily fact keys stored more than once, with their number of distinct full rows.
WITH versions AS (
  SELECT report_date, client_hash_id, content_hash_id, count(*) AS copies
  FROM fact_content_daily
  GROUP BY report_date, client_hash_id, content_hash_id, gsc_impressions, gsc_clicks, gsc_avg_position, sessions, pageviews, users, engaged_sessions, scroll_events, sessions_ai, gsc_data_available, ga4_data_available, month
)
SELECT report_date, client_hash_id, content_hash_id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM versions
GROUP BY report_date, client_hash_id, content_hash_id
HAVING sum(copies) > 1
