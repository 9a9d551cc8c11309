-- Every block of every page, with the totals of its clean rows.
WITH days AS (
  SELECT content_hash_id, report_date, sum(gsc_impressions) AS n FROM clean GROUP BY ALL
),
pages AS (
  SELECT c.content_hash_id, content_type, content_created_at AS created, min(report_date) AS first_date,
         (SELECT max(report_date) FROM clean) AS last_date
  FROM dim_content c JOIN days USING (content_hash_id) GROUP BY ALL
),
blocks AS (
  SELECT *, CAST(k AS INTEGER) AS age_block, CAST(created + CAST(30 * k AS INTEGER) AS DATE) AS start_date
  FROM pages, range(0, 1000) r(k)
),
totals AS (
  SELECT b.content_hash_id, content_type, age_block, coalesce(sum(n), 0) AS total
  FROM blocks b LEFT JOIN days d ON d.content_hash_id = b.content_hash_id AND d.report_date BETWEEN start_date AND start_date + 29
  WHERE first_date <= start_date + 7 AND start_date + 29 <= last_date
  GROUP BY ALL
)
SELECT t.content_type, t.age_block, count(*) AS pages, avg(t.total) AS mean_impressions, median(t.total) AS median_impressions,
       CASE WHEN sum(p.total) <> 0 THEN sum(t.total) FILTER (p.total IS NOT NULL) / sum(p.total) END AS ratio_to_previous
FROM totals t LEFT JOIN totals p ON p.content_hash_id = t.content_hash_id AND p.age_block = t.age_block - 1
GROUP BY t.content_type, t.age_block
