-- The top ten of the final queue as readable text.
SELECT final_rank,
  printf('%.1f', floor(final_refresh_score * 10 + 0.5) / 10) AS score,
  printf('%.3f', p) AS probability,
  CASE suggested_action WHEN 'refresh_and_review_ctr' THEN 'refresh + CTR'
    WHEN 'refresh_and_review_engagement' THEN 'refresh + engagement'
    WHEN 'expand_and_refresh' THEN 'expand + refresh' ELSE suggested_action END AS action,
  replace(replace(final_reason_codes, '_', ' '), '|', ', ') AS reasons,
  format('{:,}', impressions_90d) AS impressions,
  format('{:,}', sessions_90d) AS sessions,
  trend_direction
FROM final_rules
WHERE final_rank <= 10
