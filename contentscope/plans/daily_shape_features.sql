-- Per page over the last 90 days: active days, position volatility, weekend share of impressions.
SELECT client_hash_id, content_hash_id,
  count(DISTINCT report_date) AS active_days,
  stddev_samp(gsc_avg_position) AS position_volatility,
  CASE WHEN sum(gsc_impressions) = 0 THEN NULL
       ELSE sum(CASE WHEN isodow(report_date) IN (6, 7) THEN gsc_impressions ELSE 0 END)
            / CAST(sum(gsc_impressions) AS DOUBLE) END AS weekend_share
FROM fact_content_daily CROSS JOIN (SELECT max(report_date) AS end_date FROM fact_content_daily) e
WHERE report_date > end_date - 90
GROUP BY client_hash_id, content_hash_id
