WITH grid AS (
  SELECT * FROM (VALUES (60), (90), (120)) AS a(dep_window), (VALUES (30), (45), (60)) AS b(duration_tolerance),
    (VALUES (0.3::DOUBLE), (0.5::DOUBLE)) AS c(rating_window)
), pools AS (
  SELECT grid.*, listing_id, count(listing_id) AS pairs, count(comp_price) AS priced
  FROM grid
  LEFT JOIN candidate_pairs
    ON dep_delta <= dep_window AND duration_delta <= duration_tolerance AND rating_delta <= rating_window
  GROUP BY ALL
)
SELECT dep_window, duration_tolerance, rating_window, sum(pairs)::BIGINT AS pair_count,
  count(*) FILTER (priced >= 1) AS covered_listings, count(*) FILTER (priced >= 5) AS well_covered_listings
FROM pools
GROUP BY ALL
