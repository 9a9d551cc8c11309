-- Error rates of the baseline cut at 0.5, per content type.
WITH j AS (
  SELECT p.content_type, b.is_declining_label = 1 AS y, b.baseline_refresh_score >= 0.5::DOUBLE AS pred
  FROM baseline b JOIN prepared p USING (content_id)
),
g AS (
  SELECT content_type, count(*) AS rows, count(*) FILTER (WHERE y) AS positives,
    count(*) FILTER (WHERE pred AND y) AS tp, count(*) FILTER (WHERE pred AND NOT y) AS fp,
    count(*) FILTER (WHERE NOT pred AND y) AS fn, count(*) FILTER (WHERE NOT pred AND NOT y) AS tn
  FROM j GROUP BY content_type
)
SELECT content_type, rows::BIGINT AS rows, positives::BIGINT AS positives,
  CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) ELSE 0::DOUBLE END AS false_positive_rate,
  CASE WHEN tp + fn > 0 THEN fn::DOUBLE / (tp + fn) ELSE 0::DOUBLE END AS false_negative_rate,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0::DOUBLE END AS precision,
  CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0::DOUBLE END AS recall
FROM g
