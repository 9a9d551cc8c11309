-- Feature vector: 18 numerics, then one 0/1 entry per sorted level of each category column.
WITH levels AS (
  SELECT
  (SELECT list(DISTINCT competition_level ORDER BY competition_level) FROM prepared) AS l_competition_level,
  (SELECT list(DISTINCT content_type ORDER BY content_type) FROM prepared) AS l_content_type,
  (SELECT list(DISTINCT main_intent ORDER BY main_intent) FROM prepared) AS l_main_intent,
  (SELECT list(DISTINCT age_tier ORDER BY age_tier) FROM prepared) AS l_age_tier,
  (SELECT list(DISTINCT freshness_tier ORDER BY freshness_tier) FROM prepared) AS l_freshness_tier,
  (SELECT list(DISTINCT word_count_tier ORDER BY word_count_tier) FROM prepared) AS l_word_count_tier,
  (SELECT list(DISTINCT impression_tier ORDER BY impression_tier) FROM prepared) AS l_impression_tier,
  (SELECT list(DISTINCT position_tier ORDER BY position_tier) FROM prepared) AS l_position_tier
)
SELECT content_id,
  [search_volume::DOUBLE, competition::DOUBLE, cpc::DOUBLE, word_count::DOUBLE, char_count::DOUBLE, log_impressions_90d::DOUBLE, log_clicks_90d::DOUBLE, log_sessions_90d::DOUBLE, log_ai_sessions_90d::DOUBLE, days_with_impressions::DOUBLE, days_with_sessions::DOUBLE, content_age_days::DOUBLE, days_since_last_update::DOUBLE, ctr::DOUBLE, avg_position::DOUBLE, engagement_rate::DOUBLE, scroll_rate::DOUBLE, ai_traffic_pct::DOUBLE]
  || list_transform(l_competition_level, lambda v: CASE WHEN competition_level = v THEN 1::DOUBLE ELSE 0::DOUBLE END) || list_transform(l_content_type, lambda v: CASE WHEN content_type = v THEN 1::DOUBLE ELSE 0::DOUBLE END) || list_transform(l_main_intent, lambda v: CASE WHEN main_intent = v THEN 1::DOUBLE ELSE 0::DOUBLE END) || list_transform(l_age_tier, lambda v: CASE WHEN age_tier = v THEN 1::DOUBLE ELSE 0::DOUBLE END) || list_transform(l_freshness_tier, lambda v: CASE WHEN freshness_tier = v THEN 1::DOUBLE ELSE 0::DOUBLE END) || list_transform(l_word_count_tier, lambda v: CASE WHEN word_count_tier = v THEN 1::DOUBLE ELSE 0::DOUBLE END) || list_transform(l_impression_tier, lambda v: CASE WHEN impression_tier = v THEN 1::DOUBLE ELSE 0::DOUBLE END) || list_transform(l_position_tier, lambda v: CASE WHEN position_tier = v THEN 1::DOUBLE ELSE 0::DOUBLE END) AS features
FROM prepared CROSS JOIN levels
