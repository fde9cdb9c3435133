-- One priced snapshot per departure and moment, beside the one before it.
SELECT *, lag(price) OVER timeline AS previous_price, lag(listing_id) OVER timeline AS previous_id
FROM (
  SELECT operator_name, route_number, departure_date, departure_time, extracted_at,
    min(listing_id) AS listing_id, arg_min(price, listing_id) AS price
  FROM normalize_listings
  WHERE operator_name IS NOT NULL AND route_number IS NOT NULL AND departure_date IS NOT NULL
    AND departure_time IS NOT NULL AND extracted_at IS NOT NULL AND price IS NOT NULL
  GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY operator_name, route_number, departure_date, departure_time ORDER BY extracted_at)
