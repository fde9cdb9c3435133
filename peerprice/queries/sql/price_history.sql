WITH numbered AS (
  SELECT *, count(*) FILTER (price IS DISTINCT FROM previous_price) OVER (
    PARTITION BY operator_name, route_number, departure_date, departure_time ORDER BY extracted_at) AS run
  FROM price_timeline
), runs AS (
  SELECT operator_name, route_number, departure_date, departure_time, run, price,
    min(extracted_at) AS valid_from, count(*) AS snapshots
  FROM numbered
  GROUP BY ALL
)
SELECT operator_name, route_number, departure_date, departure_time, valid_from,
  lead(valid_from) OVER timeline AS valid_to, price, lag(price) OVER timeline AS previous_price, snapshots
FROM runs
WINDOW timeline AS (PARTITION BY operator_name, route_number, departure_date, departure_time ORDER BY run)
