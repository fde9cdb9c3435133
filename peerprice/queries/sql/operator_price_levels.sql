-- Each competitor's typical price relative to the median of its route, date and product.
SELECT operator_name, count(*) AS offers, median(ratio) AS price_index, median(rating) AS rating
FROM (
  SELECT *, price / median(price) OVER (PARTITION BY route_number, departure_date, product) AS ratio
  FROM competitor_offers
  WHERE price > 0 AND operator_name IS NOT NULL AND route_number IS NOT NULL AND departure_date IS NOT NULL
)
GROUP BY operator_name
