-- Balanced class weights n / (2 class rows).
SELECT is_declining_label::INTEGER AS is_declining_label, count(*)::BIGINT AS rows,
  (SELECT count(*) FROM prepared)::DOUBLE / (2::DOUBLE * count(*)) AS weight
FROM prepared
GROUP BY is_declining_label
