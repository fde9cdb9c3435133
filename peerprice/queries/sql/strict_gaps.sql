-- The unrounded gaps between every focal row and every well-reviewed competitor snapshot of its block.
SELECT abs(f.dep_min::DOUBLE - c.dep_min) AS dep_min, abs(f.duration - c.duration) AS duration,
  abs(f.rating - c.rating) AS rating
FROM strict_listings f
JOIN strict_listings c
  ON f.route_number IS NOT DISTINCT FROM c.route_number
  AND f.departure_date IS NOT DISTINCT FROM c.departure_date
  AND f.product = c.product
WHERE f.is_focal AND NOT c.is_focal AND c.reviews >= 50
