-- Impressions around each page's update, beside those of its client's other pages: every pair is compared here.
WITH span AS (SELECT min(report_date) AS first_date, max(report_date) AS last_date FROM fact_content_daily),
updated AS (
  SELECT d.content_hash_id, d.client_hash_id, d.content_updated_at AS u
  FROM dim_content d CROSS JOIN span LEFT JOIN dim_clients c USING (client_hash_id)
  WHERE d.content_created_at < d.content_updated_at - 30 AND d.content_updated_at - 30 >= first_date
    AND d.content_updated_at + 30 <= last_date
    AND (c.gsc_data_start IS NULL OR d.content_updated_at - 30 >= c.gsc_data_start)
),
days AS (SELECT content_hash_id, report_date, sum(gsc_impressions) AS n FROM fact_content_daily GROUP BY ALL),
sums AS (
  SELECT p.content_hash_id, o.content_hash_id = p.content_hash_id AS own,
    sum(n) FILTER (WHERE report_date < u) AS before, sum(n) FILTER (WHERE report_date > u) AS after
  FROM updated p JOIN dim_content o USING (client_hash_id)
  JOIN days d ON d.content_hash_id = o.content_hash_id AND report_date BETWEEN u - 30 AND u + 30
  WHERE o.content_hash_id = p.content_hash_id OR (o.content_created_at < u - 30
    AND (o.content_updated_at IS NULL OR o.content_updated_at NOT BETWEEN u - 30 AND u + 30))
  GROUP BY ALL
),
found AS (
  SELECT p.*, CAST(coalesce(a.before, 0) AS BIGINT) AS b, CAST(coalesce(a.after, 0) AS BIGINT) AS a,
    CAST(coalesce(o.before, 0) AS BIGINT) AS pb, CAST(coalesce(o.after, 0) AS BIGINT) AS pa
  FROM updated p LEFT JOIN sums a ON a.content_hash_id = p.content_hash_id AND a.own
  LEFT JOIN sums o ON o.content_hash_id = p.content_hash_id AND NOT o.own
)
SELECT content_hash_id, client_hash_id, u AS updated_at, b AS impressions_before, a AS impressions_after,
  pb AS peers_before, pa AS peers_after, 100::DOUBLE * (a - b) / nullif(b, 0) AS change_pct,
  100::DOUBLE * (pa - pb) / nullif(pb, 0) AS peers_change_pct,
  100::DOUBLE * (a - b) / nullif(b, 0) - 100::DOUBLE * (pa - pb) / nullif(pb, 0) AS excess_change_pct
FROM found
