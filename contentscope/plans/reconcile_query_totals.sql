-- Query-table page totals against their shares and the daily fact's last 90 days.
WITH q AS (
  SELECT content_hash_id, max(content_total_impressions_90d)::BIGINT AS total, sum(impressions_90d)::BIGINT AS kept,
    max(rare_impressions_share) AS rare, max(anonymized_impressions_share) AS anon
  FROM fact_content_query GROUP BY content_hash_id
),
d AS (
  SELECT content_hash_id, sum(gsc_impressions)::BIGINT AS daily_impressions
  FROM fact_content_daily
  WHERE report_date > (SELECT max(report_date) FROM fact_content_daily) - INTERVAL 90 DAY
  GROUP BY content_hash_id
)
SELECT coalesce(q.content_hash_id, d.content_hash_id) AS content_hash_id, q.total, q.kept,
  CASE WHEN q.total <> 0 THEN q.kept::DOUBLE / q.total::DOUBLE + q.rare + q.anon - 1::DOUBLE END AS share_gap,
  d.daily_impressions, coalesce(q.total = d.daily_impressions, false) AS matches
FROM q FULL OUTER JOIN d ON q.content_hash_id = d.content_hash_id
