-- Step-wise average precision over distinct baseline scores, descending.
WITH per_score AS (
  SELECT baseline_refresh_score AS s, count(*) FILTER (WHERE is_declining_label = 1) AS pos, count(*) AS n
  FROM baseline GROUP BY baseline_refresh_score
),
cum AS (
  SELECT s, pos, sum(pos) OVER (ORDER BY s DESC) AS cpos, sum(n) OVER (ORDER BY s DESC) AS cn FROM per_score
),
t AS (SELECT sum(pos) AS p, sum(n) - sum(pos) AS neg FROM per_score)
SELECT CASE WHEN t.p > 0 AND t.neg > 0 THEN sum(cum.pos * (cum.cpos::DOUBLE / cum.cn)) / t.p ELSE 0::DOUBLE END
  AS average_precision
FROM cum, t
GROUP BY t.p, t.neg
