SELECT gap, count(delta) AS pair_count, avg(delta) AS mean, stddev_samp(delta) AS std, min(delta) AS min,
  quantile_cont(delta, 0.25) AS p25, quantile_cont(delta, 0.5) AS p50, quantile_cont(delta, 0.75) AS p75,
  max(delta) AS max
FROM (VALUES ('dep_min'), ('duration'), ('rating')) AS names(gap)
LEFT JOIN (
  SELECT unnest(['dep_min', 'duration', 'rating']) AS gap, unnest([dep_min, duration, rating]) AS delta FROM strict_gaps
) USING (gap)
GROUP BY gap
