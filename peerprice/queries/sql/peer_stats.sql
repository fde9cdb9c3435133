SELECT route_number, departure_date, focal_departure_time, focal_product,
  count(comp_price) AS pool_size,
  (quantile_disc(comp_price, 0.5) - quantile_disc(-comp_price, 0.5)) / 2 AS peer_median,
  sum(comp_price::VARCHAR::DECIMAL(30, 6))::VARCHAR::DOUBLE / nullif(count(comp_price), 0) AS peer_mean,
  min(comp_price) AS peer_min,
  max(comp_price) AS peer_max
FROM match_comparables
WHERE route_number IS NOT NULL AND departure_date IS NOT NULL
GROUP BY ALL
