-- Every page bucketed by age, freshness, length, visibility and position (view `rates`).
WITH e AS (SELECT max(report_date) AS end_date FROM fact_content_daily),
p AS (
  SELECT d.content_hash_id,
    CAST(e.end_date - d.content_created_at AS BIGINT) AS age,
    CAST(e.end_date - d.content_updated_at AS BIGINT) AS stale,
    d.word_count, d.char_count,
    c.client_hash_id IS NOT NULL AND c.gsc_data_start IS NOT NULL AS tracked,
    r.impressions_90d, r.avg_position
  FROM dim_content d CROSS JOIN e
  LEFT JOIN dim_clients c ON d.client_hash_id = c.client_hash_id
  LEFT JOIN rates r ON d.client_hash_id = r.client_hash_id AND d.content_hash_id = r.content_hash_id
)
SELECT content_hash_id, age AS content_age_days, stale AS days_since_last_update,
  CASE WHEN age <= 14 THEN '0-14' WHEN age <= 30 THEN '15-30' WHEN age <= 90 THEN '31-90'
       WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE '365+' END AS age_tier,
  CAST(CASE WHEN age <= 14 THEN 1 WHEN age <= 30 THEN 2 WHEN age <= 90 THEN 3
       WHEN age <= 180 THEN 4 WHEN age <= 365 THEN 5 ELSE 6 END AS INTEGER) AS age_tier_order,
  CASE WHEN stale IS NULL THEN 'never' WHEN stale <= 30 THEN '0-30' WHEN stale <= 90 THEN '31-90'
       WHEN stale <= 180 THEN '91-180' ELSE '181+' END AS freshness_tier,
  CASE WHEN word_count IS NULL THEN NULL WHEN word_count < 1000 THEN '<1000' WHEN word_count < 2000 THEN '1000-2000'
       WHEN word_count < 3500 THEN '2000-3500' ELSE '3500+' END AS word_count_tier,
  CASE WHEN char_count IS NULL THEN NULL WHEN char_count < 8000 THEN '<8000' WHEN char_count < 15000 THEN '8000-15000'
       WHEN char_count < 25000 THEN '15000-25000' ELSE '25000+' END AS char_count_tier,
  CASE WHEN NOT tracked THEN 'no_data' WHEN coalesce(impressions_90d, 0) <= 0 THEN 'none'
       WHEN impressions_90d >= 30000 THEN 'excellent' WHEN impressions_90d >= 3000 THEN 'good'
       WHEN impressions_90d >= 300 THEN 'moderate' ELSE 'low' END AS impression_tier,
  CASE WHEN avg_position IS NULL OR avg_position = 0 THEN 'no_data' WHEN avg_position <= 3 THEN 'top_3'
       WHEN avg_position <= 10 THEN 'page_1' WHEN avg_position <= 20 THEN 'striking'
       WHEN avg_position <= 50 THEN 'page_3_5' ELSE 'deep' END AS position_tier
FROM p
