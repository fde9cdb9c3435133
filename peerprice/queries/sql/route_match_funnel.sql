SELECT r.route_number, focal_rows,
  (SELECT count(*) FROM competitor_offers o WHERE o.route_number IS NOT DISTINCT FROM r.route_number) AS offers,
  count(listing_id) AS key_pairs,
  count(*) FILTER (dep_delta <= 90) AS after_time,
  count(*) FILTER (dep_delta <= 90 AND duration_delta <= 45) AS after_duration,
  count(*) FILTER (dep_delta <= 90 AND duration_delta <= 45 AND rating_delta <= 0.5) AS after_rating
FROM (SELECT route_number, count(*) AS focal_rows FROM normalize_listings WHERE is_focal GROUP BY ALL) r
LEFT JOIN candidate_pairs p ON p.route_number IS NOT DISTINCT FROM r.route_number
GROUP BY r.route_number, focal_rows
