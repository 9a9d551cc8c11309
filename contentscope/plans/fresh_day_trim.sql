-- The daily fact without its last three report days.
SELECT * FROM fact_content_daily
WHERE report_date <= (SELECT max(report_date) FROM fact_content_daily) - 3
