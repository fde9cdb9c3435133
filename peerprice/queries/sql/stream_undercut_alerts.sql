SELECT f.listing_id, c.listing_id AS comp_listing_id, route_number, departure_date, extracted_at,
  c.operator_name AS comp_operator, f.price AS focal_price, c.price AS comp_price
FROM normalize_listings f JOIN normalize_listings c USING (route_number, departure_date, extracted_at, product)
WHERE f.is_focal AND NOT c.is_focal AND c.reviews >= 50
  AND abs(f.dep_min::BIGINT - c.dep_min) <= 90 AND abs(f.duration - c.duration) <= 45
  AND round_even(abs(f.rating - c.rating) * 100, 0) <= 50
  AND c.price > 0 AND f.price - c.price > greatest(75, 0.15::DOUBLE * c.price)
