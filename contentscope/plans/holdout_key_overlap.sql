-- URL and keyword hashes on both sides of a 20% client holdout of the content table (seeded MD5 client order).
WITH pc AS (
  SELECT *, CASE WHEN client_hash_id IS NULL OR client_hash_id = '' THEN 'unknown' ELSE client_hash_id END AS c
  FROM dim_content
),
ranked AS (
  SELECT c, row_number() OVER (ORDER BY md5('42:' || c), c) AS r, count(*) OVER () AS n
  FROM (SELECT DISTINCT c FROM pc)
),
split AS (
  SELECT pc.*, CASE WHEN r <= greatest(1, round(0.2 * n)) THEN 'test' ELSE 'train' END AS side
  FROM pc JOIN ranked USING (c)
),
keyed AS (
  SELECT side, 'url' AS key_type, url_hash_id AS key_value FROM split
  UNION ALL
  SELECT side, 'keyword', keyword_hash_id FROM split
)
SELECT key_type, key_value, count(*) FILTER (WHERE side = 'train')::BIGINT AS train_pages,
  count(*) FILTER (WHERE side = 'test')::BIGINT AS test_pages
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY key_type, key_value
HAVING count(*) FILTER (WHERE side = 'train') > 0 AND count(*) FILTER (WHERE side = 'test') > 0
