-- Distinct pages, clients and label values of the prepared pages.
SELECT count(*)::BIGINT AS rows, count(DISTINCT content_id)::BIGINT AS pages,
  count(DISTINCT client_id)::BIGINT AS clients, count(DISTINCT is_declining_label)::BIGINT AS label_values
FROM prepared
