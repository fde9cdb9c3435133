WITH priced AS (
  SELECT * FROM best_offers
  WHERE operator_name IS NOT NULL AND route_number IS NOT NULL AND departure_date IS NOT NULL AND price > 0
)
SELECT a.listing_id, a.operator_name, a.route_number, a.departure_date, a.product, a.price,
  count(b.price) AS pool_size,
  (quantile_disc(b.price, 0.5) - quantile_disc(-b.price, 0.5)) / 2 AS peer_median,
  a.price / peer_median AS price_ratio
FROM priced a
LEFT JOIN priced b
  ON a.route_number = b.route_number AND a.departure_date = b.departure_date AND a.product = b.product
  AND a.operator_name <> b.operator_name AND abs(a.dep_min::BIGINT - b.dep_min) <= 90
  AND abs(a.duration - b.duration) <= 45 AND round_even(abs(a.rating - b.rating) * 100, 0) <= 50
GROUP BY a.listing_id, a.operator_name, a.route_number, a.departure_date, a.product, a.price
