SELECT comp_operator, count(*) AS pair_count, count(DISTINCT listing_id) AS focal_listings,
  count(DISTINCT route_number) AS routes, avg((comp_price < focal_price)::INTEGER) AS undercut_share,
  median(comp_price / focal_price) AS median_price_ratio,
  count(DISTINCT listing_id) FILTER (comp_price = lowest) AS cheapest_for
FROM (
  SELECT *, min(comp_price) OVER (PARTITION BY listing_id) AS lowest
  FROM match_comparables
  WHERE comp_price > 0 AND focal_price > 0
)
GROUP BY comp_operator
