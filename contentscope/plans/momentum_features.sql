-- Per page: last 30 days against the 30 before, pages with at least 100 prior impressions.
SELECT * FROM (
  SELECT client_hash_id, content_hash_id,
    CAST(coalesce(sum(gsc_impressions) FILTER (WHERE report_date > end_date - 30), 0) AS BIGINT) AS imp_last30,
    CAST(coalesce(sum(gsc_clicks) FILTER (WHERE report_date > end_date - 30), 0) AS BIGINT) AS clk_last30,
    avg(gsc_avg_position) FILTER (WHERE report_date > end_date - 30) AS pos_last30,
    CAST(coalesce(sum(gsc_impressions) FILTER (WHERE report_date <= end_date - 30), 0) AS BIGINT) AS imp_prev30
  FROM fact_content_daily CROSS JOIN (SELECT max(report_date) AS end_date FROM fact_content_daily) e
  WHERE report_date > end_date - 60
  GROUP BY client_hash_id, content_hash_id
) WHERE imp_prev30 >= 100
