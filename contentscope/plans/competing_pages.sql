-- Queries for which several pages of one client compete.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_hash_id, query_hash_id
                               ORDER BY impressions_90d DESC, content_hash_id) AS place
  FROM fact_content_query
),
totals AS (
  SELECT client_hash_id, query_hash_id, count(DISTINCT content_hash_id) AS pages,
    CAST(sum(impressions_90d) AS BIGINT) AS impressions
  FROM fact_content_query GROUP BY ALL
)
SELECT client_hash_id, query_hash_id, pages, impressions, content_hash_id AS leading_content_hash_id,
  impressions_90d / impressions AS leading_share, impressions - impressions_90d AS split_impressions
FROM totals JOIN ranked USING (client_hash_id, query_hash_id)
WHERE pages > 1 AND place = 1
