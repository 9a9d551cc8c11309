-- The ten clients with the earliest search tracking start, nulls last.
SELECT
  CAST(row_number() OVER (ORDER BY gsc_data_start ASC NULLS LAST, client_hash_id) AS INTEGER) AS roster_rank,
  client_hash_id, access_profile, gsc_data_start, ga4_data_start
FROM dim_clients
ORDER BY gsc_data_start ASC NULLS LAST, client_hash_id
LIMIT 10
