-- Stored rows of each warehouse table.
SELECT 'dim_clients' AS table_name, count(*) AS row_count FROM dim_clients
UNION ALL SELECT 'dim_content', count(*) FROM dim_content
UNION ALL SELECT 'fact_content_daily', count(*) FROM fact_content_daily
UNION ALL SELECT 'fact_content_query', count(*) FROM fact_content_query
