WITH latest AS (SELECT max(report_date) AS d FROM fact_content_daily),
rows_ AS (
  SELECT DISTINCT f.* EXCLUDE (month), strftime(report_date, '%Y-%m') AS month FROM fact_content_daily f
),
clean AS (
  SELECT r.* FROM (
    SELECT *, count(*) OVER (PARTITION BY report_date, client_hash_id, content_hash_id) AS versions FROM rows_
  ) r LEFT JOIN dim_clients c USING (client_hash_id), latest
  WHERE versions = 1 AND coalesce(report_date >= gsc_data_start, true) AND report_date <= latest.d - 3
),
long_ AS (
  SELECT month, unnest(['gsc_impressions', 'gsc_clicks', 'gsc_avg_position', 'sessions', 'pageviews', 'engaged_sessions']) AS metric,
         unnest([CAST(gsc_impressions AS DOUBLE), gsc_clicks, gsc_avg_position, sessions, pageviews, engaged_sessions]) AS v
  FROM clean
),
binned AS (
  SELECT month, metric,
         CASE WHEN v IS NULL OR NOT isfinite(v) THEN 'missing' WHEN v <= 0 THEN 'zero'
              ELSE CAST(list_max(list_filter(range(-60, 64), lambda k: pow(2.0, k) <= v)) AS VARCHAR) END AS bin
  FROM long_
),
counts AS (SELECT month, metric, bin, count(*) AS n FROM binned GROUP BY ALL),
both_ AS (
  SELECT month, metric, bin, n AS now, 0 AS before FROM counts
  UNION ALL
  SELECT strftime(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m'), metric, bin, 0, n FROM counts
),
bins AS (SELECT month, metric, bin, sum(now) AS now, sum(before) AS before FROM both_ GROUP BY ALL),
totals AS (SELECT month, metric, sum(now) AS rows_, sum(before) AS rows_before, count(*) AS b FROM bins GROUP BY ALL),
shares AS (
  SELECT *, (now + 0.5) / (rows_ + 0.5 * b) AS p, (before + 0.5) / (rows_before + 0.5 * b) AS q
  FROM bins JOIN totals USING (month, metric) WHERE rows_ > 0
)
SELECT month, metric, CAST(any_value(rows_) AS BIGINT) AS rows,
       sum(CASE WHEN bin = 'missing' THEN now ELSE 0 END) / any_value(rows_) AS missing_share,
       CASE WHEN any_value(rows_before) > 0 THEN sum((p - q) * ln(p / q)) END AS drift
FROM shares GROUP BY month, metric
