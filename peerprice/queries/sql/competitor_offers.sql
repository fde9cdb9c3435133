SELECT listing_id, operator_name, route_number, departure_date, departure_time, product, search_rank,
  dep_min, duration, rating, reviews, price
FROM best_offers
WHERE NOT is_focal
