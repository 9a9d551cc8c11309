-- Momentum rows with their query mix (views `momentum`, `mix`), labelled, incomplete rows dropped.
SELECT m.client_hash_id, m.content_hash_id, m.imp_last30, m.clk_last30, m.pos_last30, m.imp_prev30,
  q.visible_queries, q.rare_share, q.anon_share, q.top_query_share,
  CAST(CASE WHEN m.imp_last30 < 0.8::DOUBLE * m.imp_prev30 THEN 1 ELSE 0 END AS INTEGER) AS is_declining
FROM momentum m LEFT JOIN mix q ON m.content_hash_id = q.content_hash_id
WHERE m.imp_prev30 IS NOT NULL AND q.visible_queries IS NOT NULL AND q.rare_share IS NOT NULL
  AND q.anon_share IS NOT NULL AND q.top_query_share IS NOT NULL
