SELECT row_number() OVER (ORDER BY abs(price_diff_pct) DESC, listing_id, context_id)::INTEGER AS position,
  listing_id, context_id, price_diff_pct,
  concat_ws(' | ',
    '- Route: ' || route_number,
    'Date: ' || strftime(departure_date, '%d %b %Y'),
    'Dep: ' || focal_departure_time,
    'Product: ' || focal_product,
    printf('Focal WAP: ₹%.0f', round_even(focal_price, 0) + 0),
    printf('Peer Median: ₹%.0f', round_even(peer_median, 0) + 0),
    printf('Diff: %.1f%%', price_diff_pct),
    'Direction: ' || direction,
    'Load Factor: ' || coalesce(printf('%.0f%%', round_even(load_factor * 100, 0) + 0), 'N/A'),
    'Top 20% Rank: ' || if(is_top_rank, 'True', 'False'),
    'Confidence: ' || confidence) AS line
FROM flagging_stage
WHERE severity = 'CRITICAL'
QUALIFY position <= 20
