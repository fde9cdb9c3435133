SELECT operator_name, route_number, departure_date, departure_time, product,
  first(price ORDER BY shown DESC, price) AS modal_price, max(shown) AS modal_count,
  sum(shown)::BIGINT AS snapshots, count(*) AS distinct_prices
FROM (
  SELECT operator_name, route_number, departure_date, departure_time, product, price, count(*) AS shown
  FROM normalize_listings
  WHERE price IS NOT NULL
  GROUP BY ALL
)
GROUP BY ALL
