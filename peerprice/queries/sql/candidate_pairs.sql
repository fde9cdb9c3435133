-- Every focal row beside every competitor offer of its route, date and product.
SELECT f.listing_id, c.listing_id AS comp_listing_id, f.route_number, f.departure_date,
  f.search_rank AS focal_rank, f.departure_time AS focal_departure_time, f.product AS focal_product,
  f.bus_type AS focal_bus_type, f.price AS focal_price, f.rating AS focal_rating, f.reviews AS focal_reviews,
  c.operator_name AS comp_operator, c.bus_type AS comp_bus_type, c.search_rank AS comp_rank,
  c.departure_time AS comp_departure_time, c.duration AS comp_duration, c.rating AS comp_rating,
  c.reviews AS comp_reviews, c.price AS comp_price,
  abs(f.dep_min::BIGINT - c.dep_min) AS dep_delta,
  abs(f.duration - c.duration) AS duration_delta,
  round_even(abs(f.rating - c.rating) * 100, 0) / 100 AS rating_delta
FROM normalize_listings f
JOIN best_offers c
  ON f.route_number IS NOT DISTINCT FROM c.route_number
  AND f.departure_date IS NOT DISTINCT FROM c.departure_date
  AND f.product = c.product
WHERE f.is_focal AND NOT c.is_focal
