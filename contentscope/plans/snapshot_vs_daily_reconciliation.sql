-- Exported fields beside the rebuilt ones (views `rates`, `trends` and `tiers`).
WITH rebuilt AS (
  SELECT t.content_hash_id,
    coalesce(impressions_90d, 0) AS impressions_90d, coalesce(clicks_90d, 0) AS clicks_90d,
    coalesce(pageviews_90d, 0) AS pageviews_90d, coalesce(sessions_90d, 0) AS sessions_90d,
    coalesce(engaged_sessions_90d, 0) AS engaged_sessions_90d, coalesce(scroll_events_90d, 0) AS scroll_events_90d,
    coalesce(ai_sessions_90d, 0) AS ai_sessions_90d, coalesce(days_with_impressions, 0) AS days_with_impressions,
    coalesce(days_with_sessions, 0) AS days_with_sessions, coalesce(impressions_last_30d, 0) AS impressions_last_30d,
    coalesce(impressions_prev_30d, 0) AS impressions_prev_30d, age_tier, freshness_tier, word_count_tier,
    char_count_tier, impression_tier, position_tier, coalesce(trend_direction, 'flat') AS trend_direction
  FROM tiers t LEFT JOIN rates USING (content_hash_id) LEFT JOIN trends USING (content_hash_id)
),
fields AS (SELECT unnest(['impressions_90d', 'clicks_90d', 'pageviews_90d', 'sessions_90d', 'engaged_sessions_90d',
  'scroll_events_90d', 'ai_sessions_90d', 'days_with_impressions', 'days_with_sessions', 'impressions_last_30d',
  'impressions_prev_30d', 'age_tier', 'freshness_tier', 'word_count_tier', 'char_count_tier', 'impression_tier',
  'position_tier', 'trend_direction']) AS field),
old AS (UNPIVOT (SELECT content_id, COLUMNS(* EXCLUDE content_id)::VARCHAR FROM linked_snapshot)
        ON COLUMNS(* EXCLUDE content_id) INTO NAME field VALUE exported),
new AS (UNPIVOT (SELECT content_hash_id, COLUMNS(* EXCLUDE content_hash_id)::VARCHAR FROM rebuilt)
        ON COLUMNS(* EXCLUDE content_hash_id) INTO NAME field VALUE rebuilt)
SELECT s.content_id, f.field, m.content_hash_id, old.exported, new.rebuilt,
  CASE WHEN m.content_hash_id IS NULL THEN 'unmapped'
       WHEN m.content_hash_id NOT IN (SELECT content_hash_id FROM dim_content) THEN 'unknown_page'
       WHEN old.exported IS NOT DISTINCT FROM new.rebuilt THEN 'match' ELSE 'mismatch' END AS status
FROM linked_snapshot s CROSS JOIN fields f
LEFT JOIN content_id_map m ON m.content_id = s.content_id
LEFT JOIN old ON old.content_id = s.content_id AND old.field = f.field
LEFT JOIN new ON new.content_hash_id = m.content_hash_id AND new.field = f.field
