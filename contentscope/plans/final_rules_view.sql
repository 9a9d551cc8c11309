-- Final-queue rules applied to the stand-in probability.
WITH s AS (
  SELECT b.*, ((days_since_last_update % 61 + 61) % 61 + 20 * is_declining_label)::DOUBLE / 100::DOUBLE AS p
  FROM baseline b
),
mm AS (SELECT min(baseline_refresh_score) AS lo, max(baseline_refresh_score) AS hi FROM s),
scored AS (
  SELECT s.*,
    least(greatest(100::DOUBLE * (0.7::DOUBLE * p + 0.3::DOUBLE *
      CASE WHEN hi = lo THEN 0::DOUBLE ELSE (baseline_refresh_score - lo) / (hi - lo) END), 0::DOUBLE), 100::DOUBLE)
      AS final_refresh_score,
    concat_ws('|', reason_codes,
      CASE WHEN p >= 0.65::DOUBLE THEN 'model_decline_risk' END,
      CASE WHEN p >= 0.5::DOUBLE AND impressions_90d >= 500 THEN 'visible_model_opportunity' END,
      CASE WHEN impressions_90d >= 500 AND avg_position > 0 AND avg_position <= 20 AND ctr < 0.5::DOUBLE
        THEN 'ctr_review_candidate' END,
      CASE WHEN sessions_90d >= 30 AND ((engagement_rate > 0 AND engagement_rate < 30)
        OR (scroll_rate > 0 AND scroll_rate < 30)) THEN 'engagement_review_candidate' END) AS final_reason_codes
  FROM s, mm
),
acted AS (
  SELECT *,
    CASE WHEN list_contains(string_split(final_reason_codes, '|'), 'thin_visible_page') THEN 'expand_and_refresh'
      WHEN list_contains(string_split(final_reason_codes, '|'), 'ctr_review_candidate')
        AND list_has_any(string_split(final_reason_codes, '|'), ['model_decline_risk', 'declining_with_demand'])
        THEN 'refresh_and_review_ctr'
      WHEN list_contains(string_split(final_reason_codes, '|'), 'engagement_review_candidate')
        AND list_has_any(string_split(final_reason_codes, '|'), ['model_decline_risk', 'declining_with_demand'])
        THEN 'refresh_and_review_engagement'
      WHEN list_has_any(string_split(final_reason_codes, '|'),
        ['stale_visible_page', 'declining_with_demand', 'model_decline_risk', 'visible_model_opportunity'])
        THEN 'refresh'
      ELSE 'monitor' END AS suggested_action
  FROM scored
),
q AS (
  SELECT quantile_cont(final_refresh_score, 0.8) AS p80, quantile_cont(final_refresh_score, 0.5) AS p50 FROM acted
),
final AS (
  SELECT acted.*,
    CASE WHEN final_refresh_score >= p80 AND impressions_90d >= 500 AND sessions_90d >= 10 AND p >= 0.5::DOUBLE
        THEN 'high'
      WHEN final_refresh_score >= p50 THEN 'medium' ELSE 'low' END AS confidence,
    CAST(row_number() OVER (ORDER BY final_refresh_score DESC, impressions_90d DESC, sessions_90d DESC, content_id)
      AS INTEGER) AS final_rank
  FROM acted, q
)
SELECT * FROM final
