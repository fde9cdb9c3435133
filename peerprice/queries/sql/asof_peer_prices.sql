WITH dated AS (
  SELECT * FROM normalize_listings
  WHERE route_number IS NOT NULL AND departure_date IS NOT NULL AND extracted_at IS NOT NULL
), latest AS (
  SELECT f.listing_id,
    CASE WHEN f.product = c.product AND abs(f.dep_min::BIGINT - c.dep_min) <= 90 AND abs(f.duration - c.duration) <= 45
          AND round_even(abs(f.rating - c.rating) * 100, 0) <= 50 THEN c.price END AS peer_price
  FROM dated f
  JOIN dated c USING (route_number, departure_date)
  WHERE f.is_focal AND NOT c.is_focal AND c.reviews >= 50
    AND c.extracted_at BETWEEN f.extracted_at - INTERVAL 24 HOUR AND f.extracted_at
  QUALIFY row_number() OVER (
    PARTITION BY f.listing_id, c.operator_name, c.departure_time ORDER BY c.extracted_at DESC, c.listing_id) = 1
)
SELECT listing_id, extracted_at, price AS focal_price, count(peer_price) AS pool_size, median(peer_price) AS peer_median
FROM dated LEFT JOIN latest USING (listing_id)
WHERE is_focal
GROUP BY ALL
