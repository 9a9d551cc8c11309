-- Mean CTR per position tier of visible lines, ranked from the highest.
SELECT position_tier, count(*)::BIGINT AS lines, avg(ctr) AS mean_ctr,
  CAST(row_number() OVER (ORDER BY avg(ctr) DESC NULLS LAST, position_tier ASC NULLS LAST) AS INTEGER) AS tier_rank
FROM raw
WHERE impressions_90d >= 100
GROUP BY position_tier
