WITH survivors AS (
  SELECT listing_id, count(*) AS candidates,
    count(*) FILTER (dep_delta <= 90) AS in_time,
    count(*) FILTER (dep_delta <= 90 AND duration_delta <= 45) AS in_duration,
    count(*) FILTER (dep_delta <= 90 AND duration_delta <= 45 AND rating_delta <= 0.5) AS in_rating
  FROM candidate_pairs
  WHERE route_number IS NOT NULL AND departure_date IS NOT NULL
  GROUP BY listing_id
)
SELECT listing_id, f.route_number, f.departure_date,
  CASE WHEN f.route_number IS NULL OR f.departure_date IS NULL THEN 'missing_key'
       WHEN dep_min IS NULL OR duration IS NULL OR rating IS NULL THEN 'unparsed'
       WHEN NOT EXISTS (SELECT 1 FROM competitor_offers o
                        WHERE o.route_number = f.route_number AND o.departure_date = f.departure_date) THEN 'no_market'
       WHEN survivors.candidates IS NULL THEN 'product'
       WHEN in_time = 0 THEN 'time'
       WHEN in_duration = 0 THEN 'duration'
       WHEN in_rating = 0 THEN 'rating'
       ELSE 'no_price' END AS reason,
  coalesce(survivors.candidates, 0) AS candidates
FROM normalize_listings f
JOIN similarity_stage USING (listing_id)
LEFT JOIN survivors USING (listing_id)
WHERE pool_size = 0
