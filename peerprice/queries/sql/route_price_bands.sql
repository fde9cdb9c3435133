SELECT route_number, count(*) AS offers, quantile_cont(price_ratio, 0.1) AS ratio_p10,
  quantile_cont(price_ratio, 0.5) AS ratio_p50, quantile_cont(price_ratio, 0.9) AS ratio_p90,
  avg((price_ratio < 0.85 OR price_ratio > 1.15)::INTEGER) AS outside_share
FROM all_operator_benchmark
WHERE pool_size >= 3 AND operator_name <> 'Focal'
GROUP BY route_number
