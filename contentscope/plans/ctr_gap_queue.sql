-- Visible pages ranked by clicks lost against their position tier's pooled CTR.
WITH visible AS (
  SELECT * FROM prepared WHERE impressions_90d >= 500 AND position_tier NOT IN ('no_data', 'unknown')
),
expected AS (
  SELECT position_tier, 100::DOUBLE * sum(clicks_90d)::DOUBLE / sum(impressions_90d)::DOUBLE AS expected_ctr
  FROM visible GROUP BY position_tier
),
gaps AS (
  SELECT v.*, e.expected_ctr, e.expected_ctr - v.ctr AS ctr_gap,
    (e.expected_ctr - v.ctr) / 100::DOUBLE * v.impressions_90d AS lost_clicks
  FROM visible v JOIN expected e USING (position_tier)
)
SELECT CAST(row_number() OVER (ORDER BY lost_clicks DESC, content_id) AS INTEGER) AS gap_rank,
  content_id, client_id, position_tier, impressions_90d, ctr, expected_ctr, ctr_gap, lost_clicks
FROM gaps
WHERE ctr_gap > 0
