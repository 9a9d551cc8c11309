-- Segments ranked by AI-referred share of measured sessions over the last 90 days.
WITH pages AS (
  SELECT content_hash_id, sum(sessions) AS ses, sum(sessions_ai) AS ai,
    max(CASE WHEN sessions_ai > 0 THEN 1 ELSE 0 END) AS has_ai
  FROM fact_content_daily CROSS JOIN (SELECT max(report_date) AS end_date FROM fact_content_daily) e
  WHERE report_date > end_date - 90 AND ga4_data_available IS TRUE
  GROUP BY content_hash_id
),
seg AS (
  SELECT d.content_type, d.main_intent, CAST(sum(ses) AS BIGINT) AS sessions, CAST(sum(ai) AS BIGINT) AS ai_sessions,
    CAST(sum(has_ai) AS BIGINT) AS pages_with_ai
  FROM pages p LEFT JOIN dim_content d ON p.content_hash_id = d.content_hash_id
  GROUP BY d.content_type, d.main_intent
),
shared AS (
  SELECT *, CASE WHEN sessions = 0 THEN NULL ELSE ai_sessions / CAST(sessions AS DOUBLE) END AS ai_share FROM seg
)
SELECT content_type, main_intent, sessions, ai_sessions, ai_share, pages_with_ai,
  CAST(row_number() OVER (ORDER BY ai_share DESC NULLS LAST, sessions DESC NULLS LAST,
    content_type ASC NULLS LAST, main_intent ASC NULLS LAST) AS INTEGER) AS segment_rank
FROM shared
