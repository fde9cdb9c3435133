SELECT route_number, time_bucket(INTERVAL 6 HOUR, extracted_at) AS window_start, count(*) AS row_count,
  count(*) FILTER ((price > 0) IS NOT TRUE) AS unpriced,
  avg(price) FILTER (price > 0 AND is_focal) AS focal_mean,
  avg(price) FILTER (price > 0 AND NOT is_focal) AS comp_mean,
  min(price) FILTER (price > 0 AND NOT is_focal) AS comp_min
FROM normalize_listings
WHERE route_number IS NOT NULL AND extracted_at IS NOT NULL
GROUP BY ALL
