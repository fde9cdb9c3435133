-- The best-ranked, well-reviewed snapshot of every departure of either side.
SELECT * FROM normalize_listings
WHERE reviews >= 50
QUALIFY row_number() OVER (
  PARTITION BY operator_name, route_number, departure_date, departure_time
  ORDER BY search_rank NULLS LAST, listing_id) = 1
