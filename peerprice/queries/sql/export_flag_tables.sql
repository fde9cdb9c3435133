SELECT listing_id, context_id, route_number, departure_date, focal_departure_time, focal_bus_type, focal_price,
  pool_size, peer_median, price_diff_pct, flag, direction, severity, confidence, load_factor, is_top_rank
FROM flagging_stage
