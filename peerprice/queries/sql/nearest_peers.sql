SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY distance, comp_listing_id)::INTEGER AS position,
  comp_listing_id, distance, comp_price
FROM (
  SELECT *, greatest(dep_delta / 90, duration_delta / 45, rating_delta / 0.5) AS distance
  FROM candidate_pairs
  WHERE route_number IS NOT NULL AND departure_date IS NOT NULL
    AND dep_delta + duration_delta + rating_delta IS NOT NULL
)
QUALIFY position <= 5
