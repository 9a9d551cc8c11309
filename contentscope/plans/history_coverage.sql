-- Clients with at least a year of search history before the latest client start.
WITH a AS (SELECT max(gsc_data_start) AS anchor_date FROM dim_clients)
SELECT a.anchor_date, count(*) AS clients,
  count(*) FILTER (WHERE gsc_data_start <= a.anchor_date - 365) AS covered_clients
FROM dim_clients CROSS JOIN a
GROUP BY a.anchor_date
