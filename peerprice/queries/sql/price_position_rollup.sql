SELECT (3 - bit_count(grouping(focal_product, route_number, departure_date)))::INTEGER AS depth,
  focal_product, route_number, departure_date,
  count(*) AS flag_rows, count(*) FILTER (flag <> 'NO COMPARABLES') AS with_comparables,
  count(*) FILTER (direction = 'TOO HIGH') AS too_high, count(*) FILTER (direction = 'TOO LOW') AS too_low,
  median(price_diff_pct) FILTER (isfinite(price_diff_pct)) AS median_diff_pct
FROM flagging_stage
GROUP BY ROLLUP (focal_product, route_number, departure_date)
HAVING count(*) > 0
