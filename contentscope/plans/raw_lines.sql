-- Raw export lines: numeric text parsed (null unless a finite number), text as is, nothing filled.
SELECT
  content_id, client_id, CAST(source_row AS BIGINT) AS source_row,
  CASE WHEN isfinite(try_cast(trim(search_volume) AS DOUBLE)) THEN try_cast(trim(search_volume) AS DOUBLE) END AS search_volume,
  CASE WHEN isfinite(try_cast(trim(word_count) AS DOUBLE)) THEN try_cast(trim(word_count) AS DOUBLE) END AS word_count,
  CASE WHEN isfinite(try_cast(trim(char_count) AS DOUBLE)) THEN try_cast(trim(char_count) AS DOUBLE) END AS char_count,
  CASE WHEN isfinite(try_cast(trim(content_age_days) AS DOUBLE)) THEN try_cast(trim(content_age_days) AS DOUBLE) END AS content_age_days,
  CASE WHEN isfinite(try_cast(trim(days_since_last_update) AS DOUBLE)) THEN try_cast(trim(days_since_last_update) AS DOUBLE) END AS days_since_last_update,
  CASE WHEN isfinite(try_cast(trim(impressions_90d) AS DOUBLE)) THEN try_cast(trim(impressions_90d) AS DOUBLE) END AS impressions_90d,
  CASE WHEN isfinite(try_cast(trim(clicks_90d) AS DOUBLE)) THEN try_cast(trim(clicks_90d) AS DOUBLE) END AS clicks_90d,
  CASE WHEN isfinite(try_cast(trim(pageviews_90d) AS DOUBLE)) THEN try_cast(trim(pageviews_90d) AS DOUBLE) END AS pageviews_90d,
  CASE WHEN isfinite(try_cast(trim(sessions_90d) AS DOUBLE)) THEN try_cast(trim(sessions_90d) AS DOUBLE) END AS sessions_90d,
  CASE WHEN isfinite(try_cast(trim(users_90d) AS DOUBLE)) THEN try_cast(trim(users_90d) AS DOUBLE) END AS users_90d,
  CASE WHEN isfinite(try_cast(trim(engaged_sessions_90d) AS DOUBLE)) THEN try_cast(trim(engaged_sessions_90d) AS DOUBLE) END AS engaged_sessions_90d,
  CASE WHEN isfinite(try_cast(trim(ai_sessions_90d) AS DOUBLE)) THEN try_cast(trim(ai_sessions_90d) AS DOUBLE) END AS ai_sessions_90d,
  CASE WHEN isfinite(try_cast(trim(scroll_events_90d) AS DOUBLE)) THEN try_cast(trim(scroll_events_90d) AS DOUBLE) END AS scroll_events_90d,
  CASE WHEN isfinite(try_cast(trim(days_with_impressions) AS DOUBLE)) THEN try_cast(trim(days_with_impressions) AS DOUBLE) END AS days_with_impressions,
  CASE WHEN isfinite(try_cast(trim(days_with_sessions) AS DOUBLE)) THEN try_cast(trim(days_with_sessions) AS DOUBLE) END AS days_with_sessions,
  CASE WHEN isfinite(try_cast(trim(impressions_last_30d) AS DOUBLE)) THEN try_cast(trim(impressions_last_30d) AS DOUBLE) END AS impressions_last_30d,
  CASE WHEN isfinite(try_cast(trim(clicks_last_30d) AS DOUBLE)) THEN try_cast(trim(clicks_last_30d) AS DOUBLE) END AS clicks_last_30d,
  CASE WHEN isfinite(try_cast(trim(sessions_last_30d) AS DOUBLE)) THEN try_cast(trim(sessions_last_30d) AS DOUBLE) END AS sessions_last_30d,
  CASE WHEN isfinite(try_cast(trim(impressions_prev_30d) AS DOUBLE)) THEN try_cast(trim(impressions_prev_30d) AS DOUBLE) END AS impressions_prev_30d,
  CASE WHEN isfinite(try_cast(trim(clicks_prev_30d) AS DOUBLE)) THEN try_cast(trim(clicks_prev_30d) AS DOUBLE) END AS clicks_prev_30d,
  CASE WHEN isfinite(try_cast(trim(sessions_prev_30d) AS DOUBLE)) THEN try_cast(trim(sessions_prev_30d) AS DOUBLE) END AS sessions_prev_30d,
  CASE WHEN isfinite(try_cast(trim(age_tier_order) AS DOUBLE)) THEN try_cast(trim(age_tier_order) AS DOUBLE) END AS age_tier_order,
  CASE WHEN isfinite(try_cast(trim(competition) AS DOUBLE)) THEN try_cast(trim(competition) AS DOUBLE) END AS competition,
  CASE WHEN isfinite(try_cast(trim(cpc) AS DOUBLE)) THEN try_cast(trim(cpc) AS DOUBLE) END AS cpc,
  CASE WHEN isfinite(try_cast(trim(ctr) AS DOUBLE)) THEN try_cast(trim(ctr) AS DOUBLE) END AS ctr,
  CASE WHEN isfinite(try_cast(trim(engagement_rate) AS DOUBLE)) THEN try_cast(trim(engagement_rate) AS DOUBLE) END AS engagement_rate,
  CASE WHEN isfinite(try_cast(trim(scroll_rate) AS DOUBLE)) THEN try_cast(trim(scroll_rate) AS DOUBLE) END AS scroll_rate,
  CASE WHEN isfinite(try_cast(trim(ai_traffic_pct) AS DOUBLE)) THEN try_cast(trim(ai_traffic_pct) AS DOUBLE) END AS ai_traffic_pct,
  CASE WHEN isfinite(try_cast(trim(avg_position) AS DOUBLE)) THEN try_cast(trim(avg_position) AS DOUBLE) END AS avg_position,
  CASE WHEN isfinite(try_cast(trim(trend_pct) AS DOUBLE)) THEN try_cast(trim(trend_pct) AS DOUBLE) END AS trend_pct,
  competition_level, content_type, main_intent, provider_used, model_used, age_tier, freshness_tier, word_count_tier, char_count_tier, impression_tier, position_tier, trend_direction
FROM content_snapshot
