SELECT f.listing_id, c.listing_id AS comp_listing_id, route_number, f.departure_date AS focal_date,
  c.departure_date AS comp_date,
  try_cast(abs((f.departure_date - c.departure_date) * 1440 + f.dep_min - c.dep_min) AS INTEGER) AS dep_delta,
  f.price AS focal_price, c.price AS comp_price
FROM normalize_listings f JOIN competitor_offers c USING (route_number, product)
WHERE f.is_focal AND abs(f.departure_date - c.departure_date) = 1 AND dep_delta <= 90
  AND abs(f.duration - c.duration) <= 45 AND round_even(abs(f.rating - c.rating) * 100, 0) <= 50
