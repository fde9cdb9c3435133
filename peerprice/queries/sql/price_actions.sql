SELECT listing_id, context_id, direction, severity,
  CASE severity WHEN 'CRITICAL' THEN 'Immediate review' WHEN 'HIGH' THEN 'Pricing action recommended'
                WHEN 'MEDIUM' THEN 'Review and consider' ELSE 'Monitor' END AS action,
  focal_price,
  if(direction = 'TOO HIGH', peer_median + greatest(75, peer_median * upper_pct / 100),
                             peer_median - greatest(75, peer_median * lower_pct / 100)) AS target_price,
  target_price - focal_price AS price_change,
  CASE WHEN available_seats >= 0 THEN abs(price_change) * available_seats END AS at_stake
FROM flagging_stage JOIN demand_context USING (listing_id, context_id)
WHERE flag = 'FLAGGED'
