-- URL and keyword hashes carried by pages of two or more clients.
WITH keyed AS (
  SELECT 'url' AS key_type, url_hash_id AS key_value, client_hash_id, content_hash_id FROM dim_content
  UNION ALL
  SELECT 'keyword', keyword_hash_id, client_hash_id, content_hash_id FROM dim_content
)
SELECT key_type, key_value, count(DISTINCT client_hash_id)::BIGINT AS clients,
  count(DISTINCT content_hash_id)::BIGINT AS pages
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY key_type, key_value
HAVING count(DISTINCT client_hash_id) >= 2
