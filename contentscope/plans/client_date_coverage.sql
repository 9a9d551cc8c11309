-- Per client of the daily fact: rows, pages, date range and rows before its tracking start.
WITH starts AS (SELECT client_hash_id, min(gsc_data_start) AS gsc_data_start FROM dim_clients GROUP BY client_hash_id)
SELECT d.client_hash_id, count(*)::BIGINT AS rows, count(DISTINCT d.content_hash_id)::BIGINT AS pages,
  min(d.report_date) AS first_date, max(d.report_date) AS last_date, max(s.gsc_data_start) AS gsc_data_start,
  count(*) FILTER (WHERE d.report_date < s.gsc_data_start)::BIGINT AS rows_before_start
FROM fact_content_daily d LEFT JOIN starts s USING (client_hash_id)
GROUP BY d.client_hash_id
