-- Pages of a client linked by keywords or queries that few of its pages have, followed from page to page.
WITH RECURSIVE asked AS (
  SELECT q.* FROM fact_content_query q JOIN dim_content c USING (client_hash_id, content_hash_id)
),
terms AS (
  SELECT client_hash_id, 'keyword' AS kind, keyword_hash_id AS term, content_hash_id AS page FROM dim_content
  WHERE keyword_hash_id IS NOT NULL
  UNION
  SELECT client_hash_id, 'query', query_hash_id, content_hash_id FROM asked
),
telling AS (SELECT client_hash_id, kind, term FROM terms GROUP BY ALL HAVING count(*) BETWEEN 2 AND 20),
links AS (
  SELECT DISTINCT a.page AS a, b.page AS b
  FROM telling JOIN terms a USING (client_hash_id, kind, term) JOIN terms b USING (client_hash_id, kind, term)
),
reached AS (
  SELECT a AS page, a AS other FROM links
  UNION
  SELECT r.page, l.b FROM reached r JOIN links l ON l.a = r.other
),
topics AS (SELECT page AS content_hash_id, min(other) AS topic_id FROM reached GROUP BY page),
members AS (
  SELECT c.client_hash_id, content_hash_id, topic_id, CAST(coalesce(sum(a.impressions_90d), 0) AS BIGINT) AS impressions
  FROM topics JOIN dim_content c USING (content_hash_id) LEFT JOIN asked a USING (content_hash_id)
  GROUP BY ALL
)
SELECT client_hash_id, content_hash_id, topic_id, count(*) OVER (PARTITION BY topic_id) AS topic_pages, impressions,
       row_number() OVER (PARTITION BY topic_id ORDER BY impressions DESC, content_hash_id) = 1 AS is_leading
FROM members
