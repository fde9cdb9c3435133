WITH pools AS (
  SELECT s.listing_id, count(comp_price) AS own_pool,
    count(DISTINCT [comp_operator]) FILTER (comp_price IS NOT NULL) AS operators,
    median(comp_price) AS own_median, s.pool_size AS reported_pool
  FROM similarity_stage s LEFT JOIN match_comparables USING (listing_id)
  GROUP BY ALL
)
SELECT listing_id, own_pool, operators, own_median,
  CASE WHEN own_pool >= 5 THEN 'HIGH' WHEN own_pool >= 3 THEN 'MEDIUM'
       WHEN own_pool > 0 THEN 'LOW' END AS own_confidence,
  reported_pool,
  (own_pool < 1 AND reported_pool >= 1) OR (own_pool < 3 AND reported_pool >= 3)
    OR (own_pool < 5 AND reported_pool >= 5) AS is_inflated
FROM pools
