SELECT listing_id, focal_price, count(*) AS peers, count(*) FILTER (price_index < 0.8) AS budget_peers,
  median(comp_price) AS own_median, median(comp_price) FILTER ((price_index < 0.8) IS NOT TRUE) AS clean_median
FROM match_comparables LEFT JOIN operator_price_levels ON operator_name = comp_operator
WHERE comp_price IS NOT NULL AND listing_id IN (SELECT listing_id FROM flagging_stage WHERE direction = 'TOO HIGH')
GROUP BY listing_id, focal_price
HAVING budget_peers > 0
