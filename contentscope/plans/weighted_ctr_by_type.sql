-- CTR per content type as a ratio of sums over the last 90 days.
WITH pages AS (
  SELECT content_hash_id, sum(gsc_impressions) AS imp, sum(gsc_clicks) AS clk
  FROM fact_content_daily CROSS JOIN (SELECT max(report_date) AS end_date FROM fact_content_daily) e
  WHERE report_date > end_date - 90
  GROUP BY content_hash_id
)
SELECT d.content_type, count(*) AS pages, CAST(sum(imp) AS BIGINT) AS impressions,
  CAST(sum(clk) AS BIGINT) AS clicks,
  CASE WHEN sum(imp) = 0 THEN NULL ELSE 100::DOUBLE * sum(clk) / sum(imp) END AS ctr
FROM pages p LEFT JOIN dim_content d ON p.content_hash_id = d.content_hash_id
GROUP BY d.content_type
