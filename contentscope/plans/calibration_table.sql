-- Mean score against the observed decline rate in ten equal-width score bins.
SELECT least(floor(baseline_refresh_score * 10), 9)::INTEGER AS bin, count(*)::BIGINT AS rows,
  avg(baseline_refresh_score) AS mean_score, avg(is_declining_label::DOUBLE) AS observed_rate
FROM baseline
GROUP BY 1
