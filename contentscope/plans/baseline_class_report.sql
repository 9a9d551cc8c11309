-- Per-class precision, recall and F1 of the baseline cut at 0.5, with accuracy and means.
WITH c AS (
  SELECT count(*) FILTER (WHERE baseline_refresh_score >= 0.5::DOUBLE AND is_declining_label = 1) AS tp,
    count(*) FILTER (WHERE baseline_refresh_score >= 0.5::DOUBLE AND is_declining_label <> 1) AS fp,
    count(*) FILTER (WHERE baseline_refresh_score < 0.5::DOUBLE AND is_declining_label = 1) AS fn,
    count(*) FILTER (WHERE baseline_refresh_score < 0.5::DOUBLE AND is_declining_label <> 1) AS tn
  FROM baseline
),
m AS (
  SELECT *, tp + fn AS s1, tn + fp AS s0,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0 END AS r0,
    CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) ELSE 0 END AS acc
  FROM c
),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
    CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0
  FROM m
)
SELECT '0' AS row_label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f1_0::DOUBLE AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, s0 + s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN s0 + s1 > 0 THEN (p0 * s0 + p1 * s1) / (s0 + s1) ELSE 0 END,
  CASE WHEN s0 + s1 > 0 THEN (r0 * s0 + r1 * s1) / (s0 + s1) ELSE 0 END,
  CASE WHEN s0 + s1 > 0 THEN (f1_0 * s0 + f1_1 * s1) / (s0 + s1) ELSE 0 END, s0 + s1 FROM f
