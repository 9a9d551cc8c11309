-- Every updated page against every candidate; the nearest one is kept.
WITH spans AS (SELECT min(report_date) AS first_date, max(report_date) AS last_date FROM fact_content_daily),
totals AS (
  SELECT content_hash_id, date_trunc('month', report_date) AS t, CAST(sum(gsc_impressions) AS BIGINT) AS n
  FROM fact_content_daily GROUP BY ALL
),
update_months AS (SELECT DISTINCT date_trunc('month', content_updated_at) AS m FROM dim_content WHERE content_updated_at IS NOT NULL),
pages AS (
  SELECT c.*, m, date_trunc('month', content_updated_at) AS updated,
         coalesce(a.n, 0) AS x1, coalesce(b.n, 0) AS x2, coalesce(d.n, 0) AS later
  FROM dim_content c CROSS JOIN update_months
  LEFT JOIN totals a ON a.content_hash_id = c.content_hash_id AND a.t = m - INTERVAL 2 MONTH
  LEFT JOIN totals b ON b.content_hash_id = c.content_hash_id AND b.t = m - INTERVAL 1 MONTH
  LEFT JOIN totals d ON d.content_hash_id = c.content_hash_id AND d.t = m + INTERVAL 1 MONTH
  WHERE content_created_at < m - INTERVAL 2 MONTH
),
asked AS (
  SELECT p.* FROM pages p LEFT JOIN dim_clients k USING (client_hash_id), spans
  WHERE updated = m AND x2 >= 100 AND first_date <= m - INTERVAL 2 MONTH AND last_date >= m + INTERVAL 2 MONTH - INTERVAL 1 DAY
    AND (gsc_data_start IS NULL OR gsc_data_start <= m - INTERVAL 2 MONTH)
),
matched AS (
  SELECT a.content_hash_id, min_by(o, (abs(o.x1 - a.x1) + abs(o.x2 - a.x2), o.content_hash_id)) AS o
  FROM asked a JOIN pages o ON o.client_hash_id = a.client_hash_id AND o.content_type = a.content_type AND o.m = a.m
    AND coalesce(o.updated NOT BETWEEN a.m - INTERVAL 2 MONTH AND a.m + INTERVAL 1 MONTH, true)
    AND 2 * greatest(a.x1, o.x1) <= 3 * least(a.x1, o.x1) AND 2 * greatest(a.x2, o.x2) <= 3 * least(a.x2, o.x2)
  GROUP BY 1
)
SELECT a.content_hash_id, a.client_hash_id, strftime(a.m, '%Y-%m') AS update_month, a.x2 AS before, a.later AS after,
       o.content_hash_id AS match_content_hash_id, o.x2 AS match_before, o.later AS match_after,
       100 * (a.later / a.x2 - o.later / o.x2) AS excess_change_pct
FROM asked a LEFT JOIN matched USING (content_hash_id)
