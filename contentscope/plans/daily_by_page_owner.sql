-- Daily rows under the client that owns the page, whichever client they name.
SELECT f.* REPLACE (coalesce(d.client_hash_id, f.client_hash_id) AS client_hash_id)
FROM fact_content_daily f LEFT JOIN dim_content d USING (content_hash_id)
