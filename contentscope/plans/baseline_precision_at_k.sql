-- Precision at k of the baseline queue (score descending, then content_id).
WITH ranked AS (SELECT *, row_number() OVER (ORDER BY baseline_refresh_score DESC, content_id) AS rn FROM baseline),
ks AS (SELECT unnest([20, 50, 100]) AS k)
SELECT k::INTEGER AS k, coalesce(avg(is_declining_label::DOUBLE), 0::DOUBLE) AS precision
FROM ks LEFT JOIN ranked ON rn <= k
GROUP BY k
