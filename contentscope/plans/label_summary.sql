-- Lines of the export, prepared rows, positives and the positive rate.
SELECT (SELECT count(*) FROM content_snapshot)::BIGINT AS raw_rows, count(*)::BIGINT AS prepared_rows,
  coalesce(sum(is_declining_label), 0)::BIGINT AS positives,
  CASE WHEN count(*) > 0 THEN coalesce(sum(is_declining_label), 0)::DOUBLE / count(*) ELSE 0::DOUBLE END
    AS positive_rate
FROM prepared
