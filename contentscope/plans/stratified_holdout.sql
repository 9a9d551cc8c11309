-- Exactly round(0.2 class rows) test rows per label class, in the seeded MD5 order of page ids.
WITH strat AS (
  SELECT content_id, client_id, is_declining_label,
    CASE WHEN row_number() OVER (PARTITION BY is_declining_label ORDER BY md5('42:' || content_id), content_id)
      <= round(0.2 * count(*) OVER (PARTITION BY is_declining_label)) THEN 'test' ELSE 'train' END AS split
  FROM prepared
)
SELECT content_id, is_declining_label, split FROM strat
