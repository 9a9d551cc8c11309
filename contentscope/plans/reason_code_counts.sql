-- The twelve most frequent reason codes of the baseline queue.
WITH codes AS (SELECT content_id, unnest(string_split(reason_codes, '|')) AS reason_code FROM baseline),
counts AS (SELECT reason_code, count(DISTINCT content_id)::BIGINT AS pages FROM codes GROUP BY reason_code)
SELECT CAST(row_number() OVER (ORDER BY pages DESC, reason_code) AS INTEGER) AS code_rank, reason_code, pages
FROM counts
QUALIFY code_rank <= 12
