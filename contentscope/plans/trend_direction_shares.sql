-- Share of prepared pages per trend direction.
SELECT trend_direction, count(*)::BIGINT AS rows, count(*)::DOUBLE / (SELECT count(*) FROM prepared) AS share
FROM prepared
GROUP BY trend_direction
