SELECT route_number, is_focal, (departure_date - extracted_at::DATE)::INTEGER AS days_ahead, count(*) AS snapshots,
  median(price) AS median_price, avg(load_factor) AS mean_load,
  avg((load_factor > 0.8)::INTEGER) AS high_load_share, avg((load_factor < 0.3)::INTEGER) AS low_load_share
FROM normalize_listings
WHERE route_number IS NOT NULL AND price > 0 AND load_factor BETWEEN 0 AND 1 AND departure_date >= extracted_at::DATE
GROUP BY ALL
