SELECT route_number, count(DISTINCT (operator_name, departure_date, departure_time)) AS departures,
  count(*) AS snapshots, exp(sum(load_offset * price_offset) / sum(load_offset * load_offset)) AS full_load_ratio
FROM (
  SELECT *, load_factor - avg(load_factor) OVER departure AS load_offset,
    ln(price) - avg(ln(price)) OVER departure AS price_offset
  FROM normalize_listings
  WHERE NOT is_focal AND price > 0 AND load_factor BETWEEN 0 AND 1 AND operator_name IS NOT NULL
    AND route_number IS NOT NULL AND departure_date IS NOT NULL AND departure_time IS NOT NULL
  WINDOW departure AS (PARTITION BY operator_name, route_number, departure_date, departure_time)
  QUALIFY count(DISTINCT load_factor) OVER departure > 1
)
GROUP BY route_number
