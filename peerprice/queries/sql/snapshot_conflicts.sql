SELECT first(listing_id ORDER BY search_rank NULLS LAST, listing_id) AS listing_id,
  count(*) AS snapshots, count(DISTINCT product) AS products,
  first(price ORDER BY search_rank NULLS LAST, listing_id) AS kept_price,
  first(price ORDER BY extracted_at DESC NULLS LAST, listing_id DESC) AS latest_price,
  min(price) AS min_price, max(price) AS max_price
FROM normalize_listings
WHERE NOT is_focal AND reviews >= 50
GROUP BY operator_name, route_number, departure_date, departure_time
HAVING count(DISTINCT product) > 1 OR count(DISTINCT price) > 1
