-- Whether three claims about pages hold within each content type.
WITH cases AS (
  SELECT 'ctr_falls_with_position' AS claim, content_type, position_tier AS bucket, -1 AS direction,
    list_position(['top_3', 'page_1', 'striking', 'page_3_5', 'deep'], position_tier) AS place, median(ctr) AS value,
    count(*) AS pages
  FROM prepared WHERE impressions_90d >= 100 GROUP BY ALL
  UNION ALL
  SELECT 'longer_gets_traffic', content_type, word_count_tier, 1,
    list_position(['<1000', '1000-2000', '2000-3500', '3500+'], word_count_tier), median(impressions_90d), count(*)
  FROM prepared GROUP BY ALL
  UNION ALL
  SELECT 'older_declines', content_type, age_tier, 1,
    list_position(['31-90', '91-180', '181-365', '365+'], age_tier), avg(is_declining_label), count(*)
  FROM prepared GROUP BY ALL
),
steps AS (
  SELECT claim, content_type,
    sign(value - lag(value) OVER (PARTITION BY claim, content_type ORDER BY place)) * direction AS step
  FROM cases WHERE place > 0 AND pages >= 30
),
verdicts AS (
  SELECT claim, content_type,
    CASE WHEN count(*) < 2 THEN 'INSUFFICIENT DATA' WHEN max(step) > 0 AND min(step) < 0 THEN 'MIXED'
         WHEN max(step) > 0 THEN 'CONFIRMED' WHEN min(step) < 0 THEN 'OPPOSITE' ELSE 'FALSE' END AS verdict
  FROM steps GROUP BY ALL
)
SELECT claim, content_type, bucket, pages, value, coalesce(verdict, 'INSUFFICIENT DATA') AS verdict
FROM cases LEFT JOIN verdicts USING (claim, content_type)
WHERE place > 0
