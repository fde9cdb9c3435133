SELECT route_number, departure_date, product FROM normalize_listings WHERE is_focal
INTERSECT
SELECT route_number, departure_date, product FROM normalize_listings WHERE NOT is_focal
