-- Suggested actions (all four) and trend directions of the baseline queue.
SELECT 'suggested_action_baseline' AS dimension, a.value, count(b.content_id)::BIGINT AS rows
FROM (VALUES ('expand_and_refresh'), ('refresh_and_review_ctr'), ('refresh'), ('monitor')) a(value)
LEFT JOIN baseline b ON b.suggested_action_baseline = a.value
GROUP BY a.value
UNION ALL
SELECT 'trend_direction', trend_direction, count(*)::BIGINT FROM baseline GROUP BY trend_direction
