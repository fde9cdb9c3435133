WITH focal AS (
  SELECT * FROM normalize_listings WHERE is_focal
), best AS (
  SELECT * FROM focal
  QUALIFY row_number() OVER (
    PARTITION BY route_number, departure_date, departure_time ORDER BY rank_num NULLS LAST, listing_id) = 1
), attached AS (
  SELECT f.listing_id, b.listing_id AS context_id, f.route_number, f.departure_date,
    b.load_factor, b.rank_num, b.total_listings, b.available_seats, b.total_seats
  FROM focal f
  JOIN best b
    ON f.route_number IS NOT DISTINCT FROM b.route_number
    AND f.departure_date IS NOT DISTINCT FROM b.departure_date
    AND left(f.departure_time, 5) IS NOT DISTINCT FROM left(b.departure_time, 5)
), cutoffs AS (
  SELECT route_number, departure_date,
    first(total_listings ORDER BY listing_id, rank_num NULLS LAST, context_id) * 0.2::DOUBLE AS rank_cutoff
  FROM attached
  WHERE total_listings IS NOT NULL
  GROUP BY ALL
)
SELECT attached.*, rank_cutoff, coalesce(rank_num <= rank_cutoff, false) AS is_top_rank
FROM attached LEFT JOIN cutoffs USING (route_number, departure_date)
