-- Rows captured, hits and misses at score cutoffs 0.1 to 0.9.
WITH cuts AS (SELECT (i / 10)::DOUBLE AS cutoff FROM range(1, 10) t(i)),
allpos AS (SELECT count(*) FILTER (WHERE is_declining_label = 1) AS p FROM baseline),
swept AS (
  SELECT cutoff, count(b.content_id) AS captured, count(*) FILTER (WHERE b.is_declining_label = 1) AS tp
  FROM cuts LEFT JOIN baseline b ON b.baseline_refresh_score >= cuts.cutoff
  GROUP BY cutoff
)
SELECT cutoff, captured::BIGINT AS captured, tp::BIGINT AS true_positives, (captured - tp)::BIGINT AS false_positives,
  CASE WHEN captured > 0 THEN tp::DOUBLE / captured ELSE 0::DOUBLE END AS precision,
  CASE WHEN p > 0 THEN tp::DOUBLE / p ELSE 0::DOUBLE END AS recall
FROM swept, allpos
