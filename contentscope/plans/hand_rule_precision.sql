-- Precision at k of the hand rule 'stale and visible' over raw lines.
WITH scored AS (
  SELECT source_row,
    CASE WHEN days_since_last_update >= 180 AND impressions_90d >= 500 THEN impressions_90d ELSE 0 END::DOUBLE AS rule_score,
    CASE WHEN lower(trend_direction) = 'down' THEN 1 ELSE 0 END AS label
  FROM raw
),
ranked AS (SELECT *, row_number() OVER (ORDER BY rule_score DESC, source_row) AS rn FROM scored),
ks AS (SELECT unnest([20, 50, 100]) AS k)
SELECT k::INTEGER AS k, coalesce(avg(label::DOUBLE), 0::DOUBLE) AS precision
FROM ks LEFT JOIN ranked ON rn <= k
GROUP BY k
