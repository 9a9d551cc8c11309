-- The stored rows of the two latest months.
SELECT * FROM fact_content_daily
WHERE month IN (SELECT DISTINCT month FROM fact_content_daily ORDER BY month DESC LIMIT 2)
