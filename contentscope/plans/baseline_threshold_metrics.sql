-- Accuracy, precision, recall and F1 of the baseline cut at 0.5; 0 on a zero denominator.
WITH c AS (
  SELECT count(*) FILTER (WHERE baseline_refresh_score >= 0.5::DOUBLE AND is_declining_label = 1) AS tp,
    count(*) FILTER (WHERE baseline_refresh_score >= 0.5::DOUBLE AND is_declining_label <> 1) AS fp,
    count(*) FILTER (WHERE baseline_refresh_score < 0.5::DOUBLE AND is_declining_label = 1) AS fn,
    count(*) FILTER (WHERE baseline_refresh_score < 0.5::DOUBLE AND is_declining_label <> 1) AS tn
  FROM baseline
),
m AS (
  SELECT CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn)::DOUBLE / (tp + fp + fn + tn) ELSE 0 END AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall
  FROM c
)
SELECT 'accuracy' AS metric, accuracy::DOUBLE AS value FROM m
UNION ALL SELECT 'precision', precision::DOUBLE FROM m
UNION ALL SELECT 'recall', recall::DOUBLE FROM m
UNION ALL SELECT 'f1', CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END::DOUBLE FROM m
