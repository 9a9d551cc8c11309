-- Five client-disjoint folds in the seeded MD5 order of client ids.
WITH pc AS (
  SELECT *, CASE WHEN client_id IS NULL OR client_id = '' THEN 'unknown' ELSE client_id END AS c FROM prepared
),
ranked AS (
  SELECT c, row_number() OVER (ORDER BY md5('42:' || c), c) AS r FROM (SELECT DISTINCT c FROM pc)
)
SELECT pc.content_id, pc.client_id, ((r - 1) % 5)::INTEGER AS fold
FROM pc JOIN ranked USING (c)
