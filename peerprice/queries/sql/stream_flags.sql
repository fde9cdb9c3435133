SELECT listing_id, context_id, route_number, departure_date, focal_price, pool_size, peer_median,
  price_diff_pct, flag, direction, severity, confidence
FROM flagging_stage
