SELECT route_number, gap, count(*) AS pair_count, quantile_disc(delta, 0.25) AS p25,
  quantile_disc(delta, 0.5) AS p50, quantile_disc(delta, 0.75) AS p75
FROM (
  SELECT route_number, unnest(['dep_min', 'duration', 'rating']) AS gap,
    unnest([dep_delta::DOUBLE, duration_delta, rating_delta]) AS delta
  FROM candidate_pairs
)
WHERE route_number IS NOT NULL AND delta IS NOT NULL
GROUP BY ALL
