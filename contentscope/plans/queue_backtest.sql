-- The rule score of every page on each of six past dates, and whether its impressions fell afterwards.
WITH cutoffs AS (
  SELECT CAST((SELECT max(report_date) FROM fact_content_daily) - CAST(30 * i AS INTEGER) AS DATE) AS c FROM range(1, 7) r(i)
),
seen AS (
  SELECT c, content_hash_id, sum(gsc_impressions) FILTER (report_date BETWEEN c - 89 AND c) AS imp,
         coalesce(floor((sum(CAST(round(gsc_avg_position * 10000) AS BIGINT)) FILTER (report_date BETWEEN c - 89 AND c)
           + 500 * count(gsc_avg_position) FILTER (report_date BETWEEN c - 89 AND c))
           / nullif(1000 * count(gsc_avg_position) FILTER (report_date BETWEEN c - 89 AND c), 0)) / 10, 0) AS pos,
         coalesce(sum(gsc_impressions) FILTER (report_date BETWEEN c - 29 AND c), 0) AS recent,
         coalesce(sum(gsc_impressions) FILTER (report_date BETWEEN c + 1 AND c + 30), 0) AS ahead
  FROM fact_content_daily, cutoffs WHERE report_date BETWEEN c - 89 AND c + 30 GROUP BY ALL
),
pages AS (
  SELECT s.*, greatest(coalesce(date_diff('day', content_updated_at, c), 0), 0) AS stale, coalesce(word_count, 0) AS words,
         least(greatest(pos, 1), 50) AS q
  FROM seen s JOIN dim_content USING (content_hash_id) WHERE imp > 0 AND content_created_at <= c - 90
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY c) AS n, min(q) OVER (PARTITION BY c) AS qmin, max(q) OVER (PARTITION BY c) AS qmax,
    (rank() OVER (PARTITION BY c ORDER BY imp) - 1 + (count(*) OVER (PARTITION BY c, imp) + 1) / 2) / n AS v,
    (rank() OVER (PARTITION BY c ORDER BY stale) - 1 + (count(*) OVER (PARTITION BY c, stale) + 1) / 2) / n AS f,
    (rank() OVER (PARTITION BY c ORDER BY words) - 1 + (count(*) OVER (PARTITION BY c, words) + 1) / 2) / n AS w
  FROM pages
),
judged AS (
  SELECT c, content_hash_id, CAST(ahead * 5 < recent * 4 AS INTEGER) AS declined,
    round(least(greatest(0.4 * v + 0.3 * f + 0.25 * CASE WHEN pos > 0
      THEN v * (1 - coalesce((q - qmin) / nullif(qmax - qmin, 0), 0)) ELSE 0 END + 0.05 * v * (1 - w), 0), 1), 9) AS score
  FROM ranked WHERE recent >= 100
),
placed AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY score DESC, content_hash_id) AS place FROM judged)
SELECT cutoffs.c AS cutoff_date, CAST(k AS INTEGER) AS k, count(place) AS pages,
       coalesce(avg(declined) FILTER (place <= k), 0) AS precision, coalesce(avg(declined), 0) AS base_rate
FROM cutoffs CROSS JOIN (VALUES (20), (50), (100)) ks(k) LEFT JOIN placed ON placed.c = cutoffs.c
GROUP BY cutoffs.c, k
