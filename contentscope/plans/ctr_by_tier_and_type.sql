-- Mean CTR per position tier and content type of visible lines.
SELECT position_tier, content_type, count(*)::BIGINT AS lines, avg(ctr) AS mean_ctr
FROM raw
WHERE impressions_90d >= 100
GROUP BY position_tier, content_type
