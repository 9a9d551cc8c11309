-- Every suggested action and confidence label of the final queue, absent ones 0.
SELECT 'suggested_action' AS dimension, a.value, count(q.content_id)::BIGINT AS rows
FROM (VALUES ('monitor'), ('refresh'), ('refresh_and_review_ctr'), ('refresh_and_review_engagement'),
  ('expand_and_refresh')) a(value)
LEFT JOIN final_rules q ON q.suggested_action = a.value
GROUP BY a.value
UNION ALL
SELECT 'confidence', a.value, count(q.content_id)::BIGINT
FROM (VALUES ('high'), ('medium'), ('low')) a(value)
LEFT JOIN final_rules q ON q.confidence = a.value
GROUP BY a.value
