-- Analytics metrics against the three-valued availability flag.
WITH tagged AS (
  SELECT CASE WHEN ga4_data_available IS NULL THEN 'null' WHEN ga4_data_available THEN 'true' ELSE 'false' END AS flag_state,
    (sessions IS NULL OR pageviews IS NULL OR users IS NULL OR engaged_sessions IS NULL OR scroll_events IS NULL OR sessions_ai IS NULL) AS any_null,
    (coalesce(sessions <> 0, false) OR coalesce(pageviews <> 0, false) OR coalesce(users <> 0, false) OR coalesce(engaged_sessions <> 0, false) OR coalesce(scroll_events <> 0, false) OR coalesce(sessions_ai <> 0, false)) AS any_nonzero
  FROM fact_content_daily
),
counts AS (
  SELECT flag_state, count(*) AS rows, count(*) FILTER (WHERE any_null) AS n_null,
    count(*) FILTER (WHERE any_nonzero) AS n_nonzero
  FROM tagged GROUP BY flag_state
)
SELECT s.flag_state, coalesce(c.rows, 0)::BIGINT AS rows, coalesce(c.n_null, 0)::BIGINT AS rows_with_null_metric,
  coalesce(c.n_nonzero, 0)::BIGINT AS rows_with_nonzero_metric
FROM (VALUES ('true'), ('false'), ('null')) s(flag_state) LEFT JOIN counts c USING (flag_state)
