-- Traffic per page and month, with the impressions of the month before and of a year earlier.
WITH months AS (
  SELECT client_hash_id, content_hash_id, date_trunc('month', report_date)::DATE AS first_day,
    CAST(coalesce(sum(gsc_impressions), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(gsc_clicks), 0) AS BIGINT) AS clicks,
    CAST(sum(sessions) AS BIGINT) AS sessions,
    count(DISTINCT report_date) FILTER (WHERE gsc_impressions > 0) AS active_days
  FROM fact_content_daily GROUP BY ALL
)
SELECT m.client_hash_id, m.content_hash_id, strftime(m.first_day, '%Y-%m') AS month, m.impressions, m.clicks, m.sessions,
  m.active_days, p.impressions AS impressions_prev_month, y.impressions AS impressions_year_ago
FROM months m
LEFT JOIN months p ON p.client_hash_id = m.client_hash_id AND p.content_hash_id = m.content_hash_id
  AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.client_hash_id = m.client_hash_id AND y.content_hash_id = m.content_hash_id
  AND y.first_day = m.first_day - INTERVAL 12 MONTH
