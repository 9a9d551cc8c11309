-- The clean rows and the keys that have only rows set aside, on a full calendar per page.
WITH latest AS (SELECT max(report_date) AS d FROM fact_content_daily),
rows_ AS (
  SELECT DISTINCT f.* EXCLUDE (month), strftime(report_date, '%Y-%m') AS month FROM fact_content_daily f
),
versions AS (
  SELECT r.*, count(*) OVER (PARTITION BY report_date, client_hash_id, content_hash_id) AS n FROM rows_ r
),
days AS (
  SELECT v.client_hash_id, v.content_hash_id, report_date,
         max(CASE WHEN n = 1 AND coalesce(report_date >= gsc_data_start, true) AND report_date <= latest.d - 3
             THEN greatest(gsc_impressions, 0) END) AS x
  FROM versions v LEFT JOIN dim_clients c USING (client_hash_id), latest
  GROUP BY 1, 2, 3
),
pages AS (
  SELECT client_hash_id, content_hash_id, min(report_date) AS first_date,
         (SELECT max(report_date) FROM days WHERE x IS NOT NULL) AS last_date
  FROM days WHERE x IS NOT NULL GROUP BY 1, 2
),
calendar AS (
  SELECT client_hash_id, content_hash_id, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS report_date
  FROM pages
),
filled AS (
  SELECT c.*, CASE WHEN d.report_date IS NULL THEN 0 ELSE d.x END AS x
  FROM calendar c LEFT JOIN days d USING (client_hash_id, content_hash_id, report_date)
),
recent AS (
  SELECT *, list(x) FILTER (x IS NOT NULL) OVER (
    PARTITION BY client_hash_id, content_hash_id ORDER BY report_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS ys
  FROM filled
),
usual AS (
  SELECT *, list_aggregate(ys, 'median') AS m FROM recent WHERE x IS NOT NULL AND len(ys) >= 21
),
measured AS (
  SELECT *, list_aggregate(list_transform(ys, lambda y: abs(ln((1 + y) / (1 + m)))), 'median') AS spread,
         ln((1 + x) / (1 + m)) AS deviation
  FROM usual WHERE m >= 10
)
SELECT report_date, client_hash_id, content_hash_id, x AS impressions, m AS usual_impressions, spread, deviation,
       CASE WHEN deviation > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM measured WHERE abs(deviation) >= 5 * greatest(1.4826 * spread, 0.25)
