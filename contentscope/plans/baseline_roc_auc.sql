-- Area under the ROC curve of the baseline: share of positive-negative pairs ordered right, ties half.
WITH pos AS (SELECT baseline_refresh_score AS s FROM baseline WHERE is_declining_label = 1),
neg AS (SELECT baseline_refresh_score AS s FROM baseline WHERE is_declining_label <> 1),
counts AS (SELECT (SELECT count(*) FROM pos) AS p, (SELECT count(*) FROM neg) AS n),
won AS (
  SELECT sum(CASE WHEN pos.s > neg.s THEN 1::DOUBLE WHEN pos.s = neg.s THEN 0.5::DOUBLE ELSE 0::DOUBLE END) AS w
  FROM pos, neg
)
SELECT p::BIGINT AS positives, n::BIGINT AS negatives,
  CASE WHEN p > 0 AND n > 0 THEN w / (p * n)::DOUBLE ELSE 0::DOUBLE END AS roc_auc
FROM counts, won
