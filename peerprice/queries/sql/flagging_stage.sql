WITH banded AS (
  SELECT s.*, c.context_id, c.load_factor, c.is_top_rank,
    CASE WHEN pool_size > 0 THEN 15 + if(load_factor > 0.8, 10, 0) + if(is_top_rank, 5, 0) END::DOUBLE AS upper_pct,
    CASE WHEN pool_size > 0 THEN 15 + if(load_factor < 0.3, 10, 0) END::DOUBLE AS lower_pct
  FROM similarity_stage s JOIN demand_context c USING (listing_id)
), breaches AS (
  SELECT *,
    CASE WHEN price_diff_pct > upper_pct AND price_diff > 75 THEN price_diff_pct - upper_pct
         WHEN price_diff_pct < -lower_pct AND price_diff < -75 THEN -price_diff_pct - lower_pct END AS excess
  FROM banded
)
SELECT listing_id, context_id, route_number, departure_date, focal_rank, focal_departure_time, focal_product,
  focal_bus_type, focal_price, focal_rating, focal_reviews, pool_size, peer_median, peer_mean, peer_min, peer_max,
  price_diff, price_diff_pct,
  CASE WHEN pool_size = 0 THEN 'NO COMPARABLES' WHEN excess IS NULL THEN 'OK' ELSE 'FLAGGED' END AS flag,
  CASE WHEN excess IS NOT NULL THEN if(price_diff > 0, 'TOO HIGH', 'TOO LOW') END AS direction,
  CASE WHEN excess > 30 THEN 'CRITICAL' WHEN excess > 15 THEN 'HIGH' WHEN excess > 5 THEN 'MEDIUM'
       WHEN excess > 0 THEN 'LOW' END AS severity,
  CASE WHEN pool_size >= 5 THEN 'HIGH' WHEN pool_size >= 3 THEN 'MEDIUM'
       WHEN pool_size > 0 THEN 'LOW' END AS confidence,
  upper_pct, lower_pct, load_factor, round_even(load_factor * 1000, 0) / 1000 + 0 AS load_factor_3dp, is_top_rank
FROM breaches
