-- Active lines, their decline share and the staleness of declining and other active lines.
WITH f AS (
  SELECT *, impressions_90d > 0 AND clicks_90d > 0 AS active,
    coalesce(lower(trend_direction) = 'down', false) AS down
  FROM raw
),
s AS (
  SELECT count(*) AS all_lines,
    count(*) FILTER (WHERE active) AS active_lines,
    count(*) FILTER (WHERE active AND down) AS declining_lines,
    avg(days_since_last_update) FILTER (WHERE active AND down) AS mean_stale_declining,
    avg(days_since_last_update) FILTER (WHERE active AND NOT down) AS mean_stale_other
  FROM f
)
SELECT all_lines::BIGINT AS all_lines, active_lines::BIGINT AS active_lines,
  CASE WHEN all_lines > 0 THEN active_lines::DOUBLE / all_lines END AS active_share,
  declining_lines::BIGINT AS declining_lines,
  CASE WHEN active_lines > 0 THEN declining_lines::DOUBLE / active_lines END AS declining_share,
  mean_stale_declining, mean_stale_other
FROM s
