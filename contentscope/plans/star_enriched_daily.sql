-- Every daily fact row with its page and client attributes.
SELECT f.*, d.content_type, d.main_intent, d.keyword_hash_id, d.url_hash_id,
  c.access_profile, c.gsc_data_start, c.ga4_data_start
FROM fact_content_daily f
LEFT JOIN dim_content d ON f.content_hash_id = d.content_hash_id
LEFT JOIN dim_clients c ON f.client_hash_id = c.client_hash_id
