SELECT listing_id, problem, is_focal
FROM (
  SELECT listing_id, is_focal,
    unnest(['route', 'date', 'operator', 'time', 'rank', 'price', 'rating', 'reviews', 'duration', 'seats']) AS problem,
    unnest([route_number IS NOT NULL, departure_date IS NOT NULL, operator_name IS NOT NULL, dep_min BETWEEN 0 AND 1439,
            rank_num BETWEEN 1 AND total_listings, price > 0, rating BETWEEN 1 AND 5, reviews >= 0, duration > 0,
            load_factor BETWEEN 0 AND 1]) AS holds
  FROM normalize_listings
)
WHERE holds IS NOT TRUE
