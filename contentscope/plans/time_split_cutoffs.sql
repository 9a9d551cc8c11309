-- Forward-window rows (view `labels`) split into train, gap and test by cutoff date.
SELECT client_hash_id, content_hash_id, cutoff_date,
  CASE WHEN cutoff_date = t THEN 'test' WHEN cutoff_date <= t - 30 THEN 'train' ELSE 'gap' END AS split
FROM labels CROSS JOIN (SELECT max(cutoff_date) AS t FROM labels) m
