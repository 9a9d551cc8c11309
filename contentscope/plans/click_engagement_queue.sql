-- Pages that win fewer clicks or engaged sessions than their position tier.
WITH placed AS (
  SELECT *, impressions_90d >= 500 AS seen, sessions_90d >= 30 AND engagement_rate > 0 AS used
  FROM prepared WHERE position_tier NOT IN ('no_data', 'unknown')
),
typical AS (
  SELECT position_tier,
    100::DOUBLE * sum(clicks_90d) FILTER (WHERE seen)::DOUBLE / sum(impressions_90d) FILTER (WHERE seen)::DOUBLE AS tier_ctr,
    100::DOUBLE * sum(engaged_sessions_90d) FILTER (WHERE used)::DOUBLE / sum(sessions_90d) FILTER (WHERE used)::DOUBLE
      AS tier_engagement
  FROM placed GROUP BY position_tier
),
expected AS (
  SELECT *, CASE WHEN seen THEN tier_ctr END AS expected_ctr, CASE WHEN used THEN tier_engagement END AS expected_engagement
  FROM placed JOIN typical USING (position_tier)
),
lost AS (
  SELECT *, greatest(coalesce((expected_ctr - ctr) / 100::DOUBLE * impressions_90d, 0), 0) AS lost_clicks,
    greatest(coalesce((expected_engagement - engagement_rate) / 100::DOUBLE * sessions_90d, 0), 0) AS lost_engaged_sessions
  FROM expected
)
SELECT row_number() OVER (ORDER BY lost_clicks + lost_engaged_sessions DESC, content_id) AS opportunity_rank, content_id,
  client_id, position_tier, impressions_90d, sessions_90d, avg_position, ctr, expected_ctr, engagement_rate,
  expected_engagement, lost_clicks, lost_engaged_sessions,
  concat_ws('|', CASE WHEN lost_clicks > 0 THEN 'low_ctr' END,
    CASE WHEN avg_position > 0 AND avg_position <= 10 THEN 'strong_position' END,
    CASE WHEN lost_engaged_sessions > 0 THEN 'weak_engagement' END) AS reason_codes,
  CASE WHEN lost_clicks > 0 AND avg_position > 0 AND avg_position <= 10 THEN 'rewrite_title_meta'
       WHEN lost_clicks > 0 THEN 'improve_snippet' ELSE 'improve_engagement' END AS suggested_action
FROM lost WHERE lost_clicks > 0 OR lost_engaged_sessions > 0
