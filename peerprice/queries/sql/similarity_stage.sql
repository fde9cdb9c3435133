WITH benchmarked AS (
  SELECT f.listing_id, f.route_number, f.departure_date, f.search_rank AS focal_rank,
    f.departure_time AS focal_departure_time, f.product AS focal_product, f.bus_type AS focal_bus_type,
    f.price AS focal_price, f.rating AS focal_rating, f.reviews AS focal_reviews,
    coalesce(s.pool_size, 0) AS pool_size,
    round_even(s.peer_median * 100, 0) / 100 + 0 AS peer_median,
    round_even(s.peer_mean * 100, 0) / 100 + 0 AS peer_mean,
    s.peer_min, s.peer_max
  FROM normalize_listings f
  LEFT JOIN peer_stats s
    ON f.route_number = s.route_number AND f.departure_date = s.departure_date
    AND f.departure_time = s.focal_departure_time AND f.product = s.focal_product
  WHERE f.is_focal
), gaps AS (
  SELECT *, round_even((focal_price - peer_median) * 100, 0) / 100 + 0 AS price_diff FROM benchmarked
)
SELECT *,
  CASE WHEN peer_median <> 0 THEN round_even(price_diff / peer_median * 100 * 10, 0) / 10 + 0
       WHEN price_diff <> 0 THEN price_diff * 'inf'::DOUBLE END AS price_diff_pct
FROM gaps
