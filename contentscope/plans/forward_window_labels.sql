-- Per page and cutoff (latest date minus 30, 60, 90, 120): back-window features, forward labels.
WITH e AS (SELECT max(report_date) AS end_date FROM fact_content_daily),
cuts AS (SELECT e.end_date - k AS cutoff_date FROM e CROSS JOIN (VALUES (30), (60), (90), (120)) t(k)),
tagged AS (
  SELECT f.client_hash_id, f.content_hash_id, f.report_date, f.gsc_impressions, f.gsc_clicks, c.cutoff_date
  FROM fact_content_daily f JOIN cuts c
    ON f.report_date > c.cutoff_date - 90 AND f.report_date <= c.cutoff_date + 30
),
s AS (
  SELECT client_hash_id, content_hash_id, cutoff_date,
    count(*) FILTER (WHERE report_date <= cutoff_date) AS back_rows,
    CAST(coalesce(sum(gsc_impressions) FILTER (WHERE report_date <= cutoff_date), 0) AS BIGINT) AS imp_back90,
    CAST(coalesce(sum(gsc_clicks) FILTER (WHERE report_date <= cutoff_date), 0) AS BIGINT) AS clk_back90,
    CAST(coalesce(sum(gsc_impressions) FILTER (WHERE report_date > cutoff_date - 60
      AND report_date <= cutoff_date - 30), 0) AS BIGINT) AS imp_prior30,
    CAST(coalesce(sum(gsc_impressions) FILTER (WHERE report_date > cutoff_date - 30
      AND report_date <= cutoff_date), 0) AS BIGINT) AS imp_recent30,
    CAST(coalesce(sum(gsc_impressions) FILTER (WHERE report_date > cutoff_date), 0) AS BIGINT) AS imp_ahead30
  FROM tagged GROUP BY client_hash_id, content_hash_id, cutoff_date
)
SELECT client_hash_id, content_hash_id, cutoff_date, imp_back90, clk_back90, imp_prior30, imp_recent30, imp_ahead30,
  CAST(imp_ahead30 < 0.8::DOUBLE * imp_recent30 AS INTEGER) AS is_declining,
  CAST(imp_ahead30 > 1.2::DOUBLE * imp_recent30 AS INTEGER) AS is_growing,
  CAST(imp_recent30 < 0.8::DOUBLE * imp_prior30 AND imp_ahead30 >= imp_prior30 AS INTEGER) AS is_recovering
FROM s WHERE back_rows > 0
