-- Prepared snapshot features: typed, zero-filled, eligible, first line per page, labelled.
WITH typed AS (
  SELECT
    content_id,
    client_id,
    CASE WHEN isfinite(try_cast(trim(search_volume) AS DOUBLE)) THEN trunc(try_cast(trim(search_volume) AS DOUBLE))::BIGINT ELSE 0 END AS search_volume,
    CASE WHEN isfinite(try_cast(trim(word_count) AS DOUBLE)) THEN trunc(try_cast(trim(word_count) AS DOUBLE))::BIGINT ELSE 0 END AS word_count,
    CASE WHEN isfinite(try_cast(trim(char_count) AS DOUBLE)) THEN trunc(try_cast(trim(char_count) AS DOUBLE))::BIGINT ELSE 0 END AS char_count,
    CASE WHEN isfinite(try_cast(trim(content_age_days) AS DOUBLE)) THEN trunc(try_cast(trim(content_age_days) AS DOUBLE))::BIGINT ELSE 0 END AS content_age_days,
    CASE WHEN isfinite(try_cast(trim(days_since_last_update) AS DOUBLE)) THEN trunc(try_cast(trim(days_since_last_update) AS DOUBLE))::BIGINT ELSE 0 END AS days_since_last_update,
    CASE WHEN isfinite(try_cast(trim(impressions_90d) AS DOUBLE)) THEN trunc(try_cast(trim(impressions_90d) AS DOUBLE))::BIGINT ELSE 0 END AS impressions_90d,
    CASE WHEN isfinite(try_cast(trim(clicks_90d) AS DOUBLE)) THEN trunc(try_cast(trim(clicks_90d) AS DOUBLE))::BIGINT ELSE 0 END AS clicks_90d,
    CASE WHEN isfinite(try_cast(trim(pageviews_90d) AS DOUBLE)) THEN trunc(try_cast(trim(pageviews_90d) AS DOUBLE))::BIGINT ELSE 0 END AS pageviews_90d,
    CASE WHEN isfinite(try_cast(trim(sessions_90d) AS DOUBLE)) THEN trunc(try_cast(trim(sessions_90d) AS DOUBLE))::BIGINT ELSE 0 END AS sessions_90d,
    CASE WHEN isfinite(try_cast(trim(users_90d) AS DOUBLE)) THEN trunc(try_cast(trim(users_90d) AS DOUBLE))::BIGINT ELSE 0 END AS users_90d,
    CASE WHEN isfinite(try_cast(trim(engaged_sessions_90d) AS DOUBLE)) THEN trunc(try_cast(trim(engaged_sessions_90d) AS DOUBLE))::BIGINT ELSE 0 END AS engaged_sessions_90d,
    CASE WHEN isfinite(try_cast(trim(ai_sessions_90d) AS DOUBLE)) THEN trunc(try_cast(trim(ai_sessions_90d) AS DOUBLE))::BIGINT ELSE 0 END AS ai_sessions_90d,
    CASE WHEN isfinite(try_cast(trim(scroll_events_90d) AS DOUBLE)) THEN trunc(try_cast(trim(scroll_events_90d) AS DOUBLE))::BIGINT ELSE 0 END AS scroll_events_90d,
    CASE WHEN isfinite(try_cast(trim(days_with_impressions) AS DOUBLE)) THEN trunc(try_cast(trim(days_with_impressions) AS DOUBLE))::BIGINT ELSE 0 END AS days_with_impressions,
    CASE WHEN isfinite(try_cast(trim(days_with_sessions) AS DOUBLE)) THEN trunc(try_cast(trim(days_with_sessions) AS DOUBLE))::BIGINT ELSE 0 END AS days_with_sessions,
    CASE WHEN isfinite(try_cast(trim(impressions_last_30d) AS DOUBLE)) THEN trunc(try_cast(trim(impressions_last_30d) AS DOUBLE))::BIGINT ELSE 0 END AS impressions_last_30d,
    CASE WHEN isfinite(try_cast(trim(clicks_last_30d) AS DOUBLE)) THEN trunc(try_cast(trim(clicks_last_30d) AS DOUBLE))::BIGINT ELSE 0 END AS clicks_last_30d,
    CASE WHEN isfinite(try_cast(trim(sessions_last_30d) AS DOUBLE)) THEN trunc(try_cast(trim(sessions_last_30d) AS DOUBLE))::BIGINT ELSE 0 END AS sessions_last_30d,
    CASE WHEN isfinite(try_cast(trim(impressions_prev_30d) AS DOUBLE)) THEN trunc(try_cast(trim(impressions_prev_30d) AS DOUBLE))::BIGINT ELSE 0 END AS impressions_prev_30d,
    CASE WHEN isfinite(try_cast(trim(clicks_prev_30d) AS DOUBLE)) THEN trunc(try_cast(trim(clicks_prev_30d) AS DOUBLE))::BIGINT ELSE 0 END AS clicks_prev_30d,
    CASE WHEN isfinite(try_cast(trim(sessions_prev_30d) AS DOUBLE)) THEN trunc(try_cast(trim(sessions_prev_30d) AS DOUBLE))::BIGINT ELSE 0 END AS sessions_prev_30d,
    CASE WHEN isfinite(try_cast(trim(age_tier_order) AS DOUBLE)) THEN trunc(try_cast(trim(age_tier_order) AS DOUBLE))::BIGINT ELSE 0 END AS age_tier_order,
    CASE WHEN isfinite(try_cast(trim(competition) AS DOUBLE)) THEN try_cast(trim(competition) AS DOUBLE) ELSE 0.0 END AS competition,
    CASE WHEN isfinite(try_cast(trim(cpc) AS DOUBLE)) THEN try_cast(trim(cpc) AS DOUBLE) ELSE 0.0 END AS cpc,
    CASE WHEN isfinite(try_cast(trim(ctr) AS DOUBLE)) THEN try_cast(trim(ctr) AS DOUBLE) ELSE 0.0 END AS ctr,
    CASE WHEN isfinite(try_cast(trim(engagement_rate) AS DOUBLE)) THEN try_cast(trim(engagement_rate) AS DOUBLE) ELSE 0.0 END AS engagement_rate,
    CASE WHEN isfinite(try_cast(trim(scroll_rate) AS DOUBLE)) THEN try_cast(trim(scroll_rate) AS DOUBLE) ELSE 0.0 END AS scroll_rate,
    CASE WHEN isfinite(try_cast(trim(ai_traffic_pct) AS DOUBLE)) THEN try_cast(trim(ai_traffic_pct) AS DOUBLE) ELSE 0.0 END AS ai_traffic_pct,
    CASE WHEN isfinite(try_cast(trim(avg_position) AS DOUBLE)) THEN try_cast(trim(avg_position) AS DOUBLE) ELSE 0.0 END AS avg_position,
    CASE WHEN isfinite(try_cast(trim(trend_pct) AS DOUBLE)) THEN try_cast(trim(trend_pct) AS DOUBLE) ELSE 0.0 END AS trend_pct,
    CASE WHEN competition_level IS NULL OR competition_level = '' OR competition_level = 'nan' THEN 'unknown' ELSE competition_level END AS competition_level,
    CASE WHEN content_type IS NULL OR content_type = '' OR content_type = 'nan' THEN 'unknown' ELSE content_type END AS content_type,
    CASE WHEN main_intent IS NULL OR main_intent = '' OR main_intent = 'nan' THEN 'unknown' ELSE main_intent END AS main_intent,
    CASE WHEN provider_used IS NULL OR provider_used = '' OR provider_used = 'nan' THEN 'unknown' ELSE provider_used END AS provider_used,
    CASE WHEN model_used IS NULL OR model_used = '' OR model_used = 'nan' THEN 'unknown' ELSE model_used END AS model_used,
    CASE WHEN age_tier IS NULL OR age_tier = '' OR age_tier = 'nan' THEN 'unknown' ELSE age_tier END AS age_tier,
    CASE WHEN freshness_tier IS NULL OR freshness_tier = '' OR freshness_tier = 'nan' THEN 'unknown' ELSE freshness_tier END AS freshness_tier,
    CASE WHEN word_count_tier IS NULL OR word_count_tier = '' OR word_count_tier = 'nan' THEN 'unknown' ELSE word_count_tier END AS word_count_tier,
    CASE WHEN char_count_tier IS NULL OR char_count_tier = '' OR char_count_tier = 'nan' THEN 'unknown' ELSE char_count_tier END AS char_count_tier,
    CASE WHEN impression_tier IS NULL OR impression_tier = '' OR impression_tier = 'nan' THEN 'unknown' ELSE impression_tier END AS impression_tier,
    CASE WHEN position_tier IS NULL OR position_tier = '' OR position_tier = 'nan' THEN 'unknown' ELSE position_tier END AS position_tier,
    CASE WHEN trend_direction IS NULL OR trend_direction = '' OR trend_direction = 'nan' THEN 'unknown' ELSE trend_direction END AS trend_direction,
    source_row
  FROM content_snapshot
),
eligible AS (
  SELECT * FROM typed WHERE impressions_90d > 0 AND content_age_days >= 90
),
firsts AS (
  SELECT * FROM eligible
  QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY source_row) = 1
)
SELECT
  *,
  CAST(CASE WHEN lower(trend_direction) = 'down' THEN 1 ELSE 0 END AS INTEGER) AS is_declining_label,
  ln(1 + impressions_90d) AS log_impressions_90d,
  ln(1 + clicks_90d) AS log_clicks_90d,
  ln(1 + sessions_90d) AS log_sessions_90d,
  ln(1 + ai_sessions_90d) AS log_ai_sessions_90d,
  CAST(clicks_90d > 0 AS INTEGER) AS has_clicks,
  CAST(ai_sessions_90d > 0 AS INTEGER) AS has_ai_sessions,
  CAST(impressions_90d >= 100 AND sessions_90d > 0 AS INTEGER) AS measurable_opportunity
FROM firsts
