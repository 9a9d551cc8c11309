-- Baseline refresh queue over the prepared pages (view `prepared`).
WITH ranked AS (
  SELECT p.*,
    (rank() OVER (ORDER BY impressions_90d) - 1
      + (count(*) OVER (PARTITION BY impressions_90d) + 1) / 2::DOUBLE) / count(*) OVER () AS visibility_score,
    (rank() OVER (ORDER BY days_since_last_update) - 1
      + (count(*) OVER (PARTITION BY days_since_last_update) + 1) / 2::DOUBLE) / count(*) OVER () AS freshness_risk_score,
    (rank() OVER (ORDER BY word_count) - 1
      + (count(*) OVER (PARTITION BY word_count) + 1) / 2::DOUBLE) / count(*) OVER () AS word_rank,
    least(greatest(avg_position, 1::DOUBLE), 50::DOUBLE) AS q
  FROM prepared p
),
bounds AS (SELECT min(q) AS qmin, max(q) AS qmax FROM ranked),
parts AS (
  SELECT r.*,
    CASE WHEN avg_position > 0
      THEN (1::DOUBLE - CASE WHEN qmax = qmin THEN 0::DOUBLE ELSE (q - qmin) / (qmax - qmin) END) * visibility_score
      ELSE 0::DOUBLE END AS position_opportunity_score,
    (1::DOUBLE - word_rank) * visibility_score AS depth_gap_score
  FROM ranked r CROSS JOIN bounds
),
flags AS (
  SELECT *,
    least(greatest(0.4::DOUBLE * visibility_score + 0.3::DOUBLE * freshness_risk_score
      + 0.25::DOUBLE * position_opportunity_score + 0.05::DOUBLE * depth_gap_score, 0::DOUBLE), 1::DOUBLE)
      AS baseline_refresh_score,
    days_since_last_update >= 180 AND impressions_90d >= 500 AS r_stale,
    lower(trend_direction) = 'down' AND impressions_90d >= 100 AS r_declining,
    word_count > 0 AND word_count < 1200 AND impressions_90d >= 250 AS r_thin,
    avg_position > 0 AND avg_position <= 10 AND content_age_days >= 180 AS r_page_one,
    impressions_90d >= 500 AND avg_position > 0 AND avg_position <= 20 AND ctr < 0.5::DOUBLE AS r_low_ctr,
    sessions_90d >= 30 AND ((engagement_rate > 0 AND engagement_rate < 30)
      OR (scroll_rate > 0 AND scroll_rate < 30)) AS r_low_engagement
  FROM parts
),
coded AS (
  SELECT *,
    concat_ws('|',
      CASE WHEN r_stale THEN 'stale_visible_page' END,
      CASE WHEN r_declining THEN 'declining_with_demand' END,
      CASE WHEN r_thin THEN 'thin_visible_page' END,
      CASE WHEN r_page_one THEN 'page_one_decay_risk' END,
      CASE WHEN r_low_ctr THEN 'low_ctr_visible_page' END,
      CASE WHEN r_low_engagement THEN 'low_engagement_visible_page' END) AS codes
  FROM flags
)
SELECT
  content_id, client_id,
  CAST(row_number() OVER (ORDER BY baseline_refresh_score DESC, content_id) AS INTEGER) AS baseline_rank,
  baseline_refresh_score, visibility_score, freshness_risk_score, position_opportunity_score, depth_gap_score,
  CASE WHEN codes = '' THEN 'general_refresh_review' ELSE codes END AS reason_codes,
  CASE WHEN r_thin THEN 'expand_and_refresh'
       WHEN r_low_ctr THEN 'refresh_and_review_ctr'
       WHEN r_stale OR r_declining THEN 'refresh'
       ELSE 'monitor' END AS suggested_action_baseline,
  is_declining_label, impressions_90d, clicks_90d, sessions_90d, avg_position, ctr, engagement_rate,
  scroll_rate, content_age_days, days_since_last_update, word_count, trend_direction
FROM coded
