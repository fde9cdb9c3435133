SELECT listing_id, previous_id, operator_name, route_number, extracted_at, previous_price, price
FROM price_timeline
WHERE previous_price > 0 AND abs(price - previous_price) > greatest(75, 0.15::DOUBLE * previous_price)
