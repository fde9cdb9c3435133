SELECT listing_id, operator_name, route_number, departure_date, departure_time, product, search_rank, price,
  count(*) OVER departure AS snapshots
FROM normalize_listings
WHERE NOT is_focal AND reviews >= 50
WINDOW departure AS (PARTITION BY operator_name, route_number, departure_date, departure_time)
QUALIFY row_number() OVER (departure ORDER BY search_rank NULLS LAST, listing_id) = 1
