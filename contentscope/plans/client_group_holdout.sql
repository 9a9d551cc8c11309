-- Whole clients held out (seeded MD5 order), or a stratified row split when that cannot work.
WITH pc AS (
  SELECT *, CASE WHEN client_id IS NULL OR client_id = '' THEN 'unknown' ELSE client_id END AS c FROM prepared
),
ranked AS (
  SELECT c, row_number() OVER (ORDER BY md5('42:' || c), c) AS r, count(*) OVER () AS n
  FROM (SELECT DISTINCT c FROM pc)
),
grp AS (
  SELECT pc.content_id, pc.client_id, pc.is_declining_label, ranked.n,
    CASE WHEN r <= greatest(1, round(0.2 * n)) THEN 'test' ELSE 'train' END AS split
  FROM pc JOIN ranked USING (c)
),
ok AS (
  SELECT max(n) >= 5
    AND count(DISTINCT is_declining_label) FILTER (WHERE split = 'train') >= 2
    AND count(DISTINCT is_declining_label) FILTER (WHERE split = 'test') >= 2 AS good
  FROM grp
),
strat AS (
  SELECT content_id, client_id, is_declining_label,
    CASE WHEN row_number() OVER (PARTITION BY is_declining_label ORDER BY md5('42:' || content_id), content_id)
      <= round(0.2 * count(*) OVER (PARTITION BY is_declining_label)) THEN 'test' ELSE 'train' END AS split
  FROM prepared
)
SELECT content_id, client_id, split, 'client_holdout' AS scheme FROM grp, ok WHERE good
UNION ALL
SELECT content_id, client_id, split, 'stratified_row_holdout' FROM strat, ok WHERE NOT good
