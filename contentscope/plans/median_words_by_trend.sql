-- Median word count per exact trend direction text.
SELECT trend_direction, count(word_count)::BIGINT AS "values", quantile_cont(word_count, 0.5) AS median_word_count
FROM raw
WHERE trend_direction IS NOT NULL
GROUP BY trend_direction
