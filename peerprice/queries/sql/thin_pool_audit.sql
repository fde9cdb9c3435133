SELECT listing_id, context_id, route_number, direction, severity, confidence, pool_size, offers, operators,
  operators = 1 AS is_single_operator, peer_min = peer_max AS is_flat
FROM flagging_stage
JOIN (
  SELECT route_number, departure_date, focal_departure_time, focal_product,
    count(DISTINCT comp_listing_id) AS offers, count(DISTINCT [comp_operator]) AS operators
  FROM match_comparables
  WHERE comp_price IS NOT NULL
  GROUP BY ALL
) USING (route_number, departure_date, focal_departure_time, focal_product)
WHERE flag = 'FLAGGED' AND (operators = 1 OR peer_min = peer_max)
