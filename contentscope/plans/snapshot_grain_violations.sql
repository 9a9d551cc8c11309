-- Page ids exported on more than one line.
SELECT content_id, count(*)::BIGINT AS lines, min(CAST(source_row AS BIGINT)) AS first_source_row,
  count(DISTINCT content_age_days)::BIGINT AS ages
FROM content_snapshot
GROUP BY content_id
HAVING count(*) > 1
