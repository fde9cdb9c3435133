SELECT t.*, price AS listed_price,
  CASE WHEN price IS NULL THEN 'no_price' WHEN abs(price - tier_price) <= 1 THEN 'agrees' ELSE 'differs' END AS status
FROM (
  SELECT listing_id, count(*) AS tiers, sum(seat_count)::BIGINT AS seats, min(fare) AS min_fare, max(fare) AS max_fare,
    sum(fare * seat_count) / sum(seat_count) AS tier_price
  FROM (SELECT DISTINCT * FROM fare_tiers)
  WHERE isfinite(fare) AND fare > 0 AND seat_count > 0
  GROUP BY listing_id
) t
LEFT JOIN normalize_listings USING (listing_id)
