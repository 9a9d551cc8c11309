-- Pearson r of search volume and impressions, over all lines and over lines with impressions.
WITH s AS (
  SELECT
    count(*) FILTER (WHERE search_volume IS NOT NULL AND impressions_90d IS NOT NULL) AS n_all,
    covar_pop(search_volume, impressions_90d) FILTER (WHERE search_volume IS NOT NULL AND impressions_90d IS NOT NULL) AS c_all,
    stddev_pop(search_volume) FILTER (WHERE search_volume IS NOT NULL AND impressions_90d IS NOT NULL) AS sx_all,
    stddev_pop(impressions_90d) FILTER (WHERE search_volume IS NOT NULL AND impressions_90d IS NOT NULL) AS sy_all,
    count(*) FILTER (WHERE search_volume IS NOT NULL AND impressions_90d > 0) AS n_pos,
    covar_pop(search_volume, impressions_90d) FILTER (WHERE search_volume IS NOT NULL AND impressions_90d > 0) AS c_pos,
    stddev_pop(search_volume) FILTER (WHERE search_volume IS NOT NULL AND impressions_90d > 0) AS sx_pos,
    stddev_pop(impressions_90d) FILTER (WHERE search_volume IS NOT NULL AND impressions_90d > 0) AS sy_pos
  FROM raw
)
SELECT 'all' AS scope, n_all::BIGINT AS pairs,
  CASE WHEN n_all >= 2 AND sx_all * sy_all <> 0 THEN c_all / (sx_all * sy_all) END AS pearson_r FROM s
UNION ALL
SELECT 'impressions_gt_0', n_pos::BIGINT,
  CASE WHEN n_pos >= 2 AND sx_pos * sy_pos <> 0 THEN c_pos / (sx_pos * sy_pos) END FROM s
