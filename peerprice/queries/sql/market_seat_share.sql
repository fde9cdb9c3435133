SELECT route_number, departure_date, product, count(*) AS departures, count(*) FILTER (is_focal) AS focal_departures,
  sum(total_seats) AS seats, sum(total_seats - available_seats) AS sold,
  sum(if(is_focal, total_seats, 0)) / seats AS seat_share,
  sum(if(is_focal, total_seats - available_seats, 0)) / nullif(sold, 0) AS sold_share
FROM (
  SELECT * FROM normalize_listings
  WHERE route_number IS NOT NULL AND departure_date IS NOT NULL AND total_seats > 0 AND load_factor BETWEEN 0 AND 1
  QUALIFY row_number() OVER (
    PARTITION BY operator_name, route_number, departure_date, departure_time
    ORDER BY extracted_at DESC NULLS LAST, listing_id DESC) = 1
)
GROUP BY route_number, departure_date, product
