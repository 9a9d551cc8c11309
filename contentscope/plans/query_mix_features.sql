-- Per page: query diversity and concentration; page-level values are taken once.
SELECT content_hash_id,
  max(content_visible_query_count) AS visible_queries,
  max(rare_impressions_share) AS rare_share,
  max(anonymized_impressions_share) AS anon_share,
  max(impressions_90d) AS top_query_impressions,
  CAST(sum(impressions_90d) AS BIGINT) AS kept_impressions,
  CASE WHEN sum(impressions_90d) = 0 THEN NULL
       ELSE max(impressions_90d) / CAST(sum(impressions_90d) AS DOUBLE) END AS top_query_share
FROM fact_content_query
GROUP BY content_hash_id
