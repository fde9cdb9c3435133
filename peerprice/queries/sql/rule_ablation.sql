WITH by_mean AS (
  SELECT *, round_even((focal_price - peer_mean) * 100, 0) / 100 AS mean_diff,
    CASE WHEN peer_mean <> 0 THEN round_even(mean_diff / peer_mean * 100 * 10, 0) / 10
         WHEN mean_diff <> 0 THEN mean_diff * 'inf'::DOUBLE END AS mean_pct
  FROM flagging_stage
), varied AS (
  SELECT variant, flag,
    if(variant = 'mean_benchmark', mean_diff, price_diff) AS diff,
    if(variant = 'mean_benchmark', mean_pct, price_diff_pct) AS pct,
    coalesce(pct > 15 + if(load_factor > 0.8, for_load, 0) + if(is_top_rank, for_rank, 0)
      AND (variant = 'percent_only' OR diff > 75), false) AS is_high,
    coalesce(pct < -15 - if(load_factor < 0.3, for_load, 0)
      AND (variant = 'percent_only' OR diff < -75), false) AS is_low
  FROM (VALUES ('standard', 10, 5), ('no_load', 0, 5), ('no_rank', 10, 0), ('flat', 0, 0), ('percent_only', 10, 5),
               ('mean_benchmark', 10, 5)) AS variants(variant, for_load, for_rank)
  LEFT JOIN by_mean ON true
)
SELECT variant, count(*) FILTER (is_high) AS too_high, count(*) FILTER (is_low) AS too_low,
  count(*) FILTER ((is_high OR is_low) AND flag <> 'FLAGGED') AS newly_flagged,
  count(*) FILTER (NOT (is_high OR is_low) AND flag = 'FLAGGED') AS no_longer_flagged
FROM varied
GROUP BY variant
