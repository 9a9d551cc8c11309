-- Per page: impressions of the last 30 days against the 30 before, classified.
WITH s AS (
  SELECT client_hash_id, content_hash_id,
    CAST(coalesce(sum(gsc_impressions) FILTER (WHERE report_date > end_date - 30), 0) AS BIGINT) AS impressions_last_30d,
    CAST(coalesce(sum(gsc_impressions) FILTER (WHERE report_date <= end_date - 30), 0) AS BIGINT) AS impressions_prev_30d
  FROM fact_content_daily CROSS JOIN (SELECT max(report_date) AS end_date FROM fact_content_daily) e
  WHERE report_date > end_date - 60
  GROUP BY client_hash_id, content_hash_id
)
SELECT client_hash_id, content_hash_id, impressions_last_30d, impressions_prev_30d,
  CASE WHEN impressions_prev_30d = 0 THEN NULL
       ELSE floor(100::DOUBLE * (impressions_last_30d - impressions_prev_30d) / impressions_prev_30d * 10::DOUBLE
                  + 0.5::DOUBLE) / 10::DOUBLE END AS trend_pct,
  CASE WHEN impressions_prev_30d = 0 AND impressions_last_30d = 0 THEN 'flat'
       WHEN impressions_prev_30d = 0 THEN 'new'
       WHEN impressions_last_30d > 1.2::DOUBLE * impressions_prev_30d THEN 'up'
       WHEN impressions_last_30d < 0.8::DOUBLE * impressions_prev_30d THEN 'down'
       ELSE 'stable' END AS trend_direction
FROM s
