-- Model numerics centred and scaled by the population deviation over prepared pages.
WITH s AS (
  SELECT
    avg(search_volume::DOUBLE) AS m_search_volume, stddev_pop(search_volume::DOUBLE) AS s_search_volume,
    avg(competition::DOUBLE) AS m_competition, stddev_pop(competition::DOUBLE) AS s_competition,
    avg(cpc::DOUBLE) AS m_cpc, stddev_pop(cpc::DOUBLE) AS s_cpc,
    avg(word_count::DOUBLE) AS m_word_count, stddev_pop(word_count::DOUBLE) AS s_word_count,
    avg(char_count::DOUBLE) AS m_char_count, stddev_pop(char_count::DOUBLE) AS s_char_count,
    avg(log_impressions_90d::DOUBLE) AS m_log_impressions_90d, stddev_pop(log_impressions_90d::DOUBLE) AS s_log_impressions_90d,
    avg(log_clicks_90d::DOUBLE) AS m_log_clicks_90d, stddev_pop(log_clicks_90d::DOUBLE) AS s_log_clicks_90d,
    avg(log_sessions_90d::DOUBLE) AS m_log_sessions_90d, stddev_pop(log_sessions_90d::DOUBLE) AS s_log_sessions_90d,
    avg(log_ai_sessions_90d::DOUBLE) AS m_log_ai_sessions_90d, stddev_pop(log_ai_sessions_90d::DOUBLE) AS s_log_ai_sessions_90d,
    avg(days_with_impressions::DOUBLE) AS m_days_with_impressions, stddev_pop(days_with_impressions::DOUBLE) AS s_days_with_impressions,
    avg(days_with_sessions::DOUBLE) AS m_days_with_sessions, stddev_pop(days_with_sessions::DOUBLE) AS s_days_with_sessions,
    avg(content_age_days::DOUBLE) AS m_content_age_days, stddev_pop(content_age_days::DOUBLE) AS s_content_age_days,
    avg(days_since_last_update::DOUBLE) AS m_days_since_last_update, stddev_pop(days_since_last_update::DOUBLE) AS s_days_since_last_update,
    avg(ctr::DOUBLE) AS m_ctr, stddev_pop(ctr::DOUBLE) AS s_ctr,
    avg(avg_position::DOUBLE) AS m_avg_position, stddev_pop(avg_position::DOUBLE) AS s_avg_position,
    avg(engagement_rate::DOUBLE) AS m_engagement_rate, stddev_pop(engagement_rate::DOUBLE) AS s_engagement_rate,
    avg(scroll_rate::DOUBLE) AS m_scroll_rate, stddev_pop(scroll_rate::DOUBLE) AS s_scroll_rate,
    avg(ai_traffic_pct::DOUBLE) AS m_ai_traffic_pct, stddev_pop(ai_traffic_pct::DOUBLE) AS s_ai_traffic_pct
  FROM prepared
)
SELECT content_id,
  CASE WHEN s_search_volume = 0 OR s_search_volume IS NULL THEN 0::DOUBLE ELSE (search_volume::DOUBLE - m_search_volume) / s_search_volume END AS z_search_volume,
  CASE WHEN s_competition = 0 OR s_competition IS NULL THEN 0::DOUBLE ELSE (competition::DOUBLE - m_competition) / s_competition END AS z_competition,
  CASE WHEN s_cpc = 0 OR s_cpc IS NULL THEN 0::DOUBLE ELSE (cpc::DOUBLE - m_cpc) / s_cpc END AS z_cpc,
  CASE WHEN s_word_count = 0 OR s_word_count IS NULL THEN 0::DOUBLE ELSE (word_count::DOUBLE - m_word_count) / s_word_count END AS z_word_count,
  CASE WHEN s_char_count = 0 OR s_char_count IS NULL THEN 0::DOUBLE ELSE (char_count::DOUBLE - m_char_count) / s_char_count END AS z_char_count,
  CASE WHEN s_log_impressions_90d = 0 OR s_log_impressions_90d IS NULL THEN 0::DOUBLE ELSE (log_impressions_90d::DOUBLE - m_log_impressions_90d) / s_log_impressions_90d END AS z_log_impressions_90d,
  CASE WHEN s_log_clicks_90d = 0 OR s_log_clicks_90d IS NULL THEN 0::DOUBLE ELSE (log_clicks_90d::DOUBLE - m_log_clicks_90d) / s_log_clicks_90d END AS z_log_clicks_90d,
  CASE WHEN s_log_sessions_90d = 0 OR s_log_sessions_90d IS NULL THEN 0::DOUBLE ELSE (log_sessions_90d::DOUBLE - m_log_sessions_90d) / s_log_sessions_90d END AS z_log_sessions_90d,
  CASE WHEN s_log_ai_sessions_90d = 0 OR s_log_ai_sessions_90d IS NULL THEN 0::DOUBLE ELSE (log_ai_sessions_90d::DOUBLE - m_log_ai_sessions_90d) / s_log_ai_sessions_90d END AS z_log_ai_sessions_90d,
  CASE WHEN s_days_with_impressions = 0 OR s_days_with_impressions IS NULL THEN 0::DOUBLE ELSE (days_with_impressions::DOUBLE - m_days_with_impressions) / s_days_with_impressions END AS z_days_with_impressions,
  CASE WHEN s_days_with_sessions = 0 OR s_days_with_sessions IS NULL THEN 0::DOUBLE ELSE (days_with_sessions::DOUBLE - m_days_with_sessions) / s_days_with_sessions END AS z_days_with_sessions,
  CASE WHEN s_content_age_days = 0 OR s_content_age_days IS NULL THEN 0::DOUBLE ELSE (content_age_days::DOUBLE - m_content_age_days) / s_content_age_days END AS z_content_age_days,
  CASE WHEN s_days_since_last_update = 0 OR s_days_since_last_update IS NULL THEN 0::DOUBLE ELSE (days_since_last_update::DOUBLE - m_days_since_last_update) / s_days_since_last_update END AS z_days_since_last_update,
  CASE WHEN s_ctr = 0 OR s_ctr IS NULL THEN 0::DOUBLE ELSE (ctr::DOUBLE - m_ctr) / s_ctr END AS z_ctr,
  CASE WHEN s_avg_position = 0 OR s_avg_position IS NULL THEN 0::DOUBLE ELSE (avg_position::DOUBLE - m_avg_position) / s_avg_position END AS z_avg_position,
  CASE WHEN s_engagement_rate = 0 OR s_engagement_rate IS NULL THEN 0::DOUBLE ELSE (engagement_rate::DOUBLE - m_engagement_rate) / s_engagement_rate END AS z_engagement_rate,
  CASE WHEN s_scroll_rate = 0 OR s_scroll_rate IS NULL THEN 0::DOUBLE ELSE (scroll_rate::DOUBLE - m_scroll_rate) / s_scroll_rate END AS z_scroll_rate,
  CASE WHEN s_ai_traffic_pct = 0 OR s_ai_traffic_pct IS NULL THEN 0::DOUBLE ELSE (ai_traffic_pct::DOUBLE - m_ai_traffic_pct) / s_ai_traffic_pct END AS z_ai_traffic_pct
FROM prepared CROSS JOIN s
