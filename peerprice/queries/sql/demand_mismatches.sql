SELECT route_number, departure_date, focal_departure_time, kind, count(*) OVER departure AS flag_rows,
  listing_id, focal_price, peer_median, price_diff_pct, load_factor
FROM (
  SELECT *,
    CASE WHEN direction = 'TOO HIGH' AND is_top_rank AND load_factor >= 0 AND load_factor < 0.3 THEN 'visible_and_empty'
         WHEN direction = 'TOO LOW' AND load_factor > 0.8 AND load_factor <= 1 THEN 'full_and_cheap' END AS kind
  FROM flagging_stage
)
WHERE kind IS NOT NULL
WINDOW departure AS (PARTITION BY route_number, departure_date, focal_departure_time, kind)
QUALIFY row_number() OVER (departure ORDER BY abs(price_diff_pct) DESC, listing_id, context_id) = 1
