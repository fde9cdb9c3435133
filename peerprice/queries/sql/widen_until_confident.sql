SELECT f.listing_id, factor, count(comp_price) AS pool_size, pool_size >= 3 AS is_confident,
  median(comp_price) AS peer_median
FROM (
  SELECT listing_id, unnest([1, 1.5, 2, 3, 4]::DOUBLE[]) AS factor
  FROM normalize_listings
  WHERE is_focal AND route_number IS NOT NULL AND departure_date IS NOT NULL
) f
LEFT JOIN candidate_pairs p
  ON p.listing_id = f.listing_id
  AND dep_delta <= 90 * factor AND duration_delta <= 45 * factor AND rating_delta <= 0.5 * factor
GROUP BY f.listing_id, factor
HAVING pool_size >= 3 OR factor = 4
QUALIFY factor = min(factor) OVER (PARTITION BY f.listing_id)
