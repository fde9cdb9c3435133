WITH searches AS (
  SELECT route_number, departure_date, extracted_at, max(total_listings) AS stated_total, list(rank_num) AS ranks
  FROM normalize_listings
  WHERE route_number IS NOT NULL AND departure_date IS NOT NULL AND extracted_at IS NOT NULL AND rank_num IS NOT NULL
  GROUP BY ALL
), absent AS (
  SELECT * EXCLUDE (ranks),
    place - row_number() OVER (PARTITION BY route_number, departure_date, extracted_at ORDER BY place) AS hole
  FROM (SELECT *, unnest(generate_series(1, stated_total)) AS place FROM searches)
  WHERE NOT list_contains(ranks, place)
), holes AS (
  SELECT * EXCLUDE (place), min(place) AS start, count(*) AS size FROM absent GROUP BY ALL
)
SELECT route_number, departure_date, extracted_at, stated_total, (stated_total - sum(size))::BIGINT AS ranks_seen,
  min(start)::INTEGER AS first_missing, max(size)::INTEGER AS longest_gap
FROM holes
GROUP BY route_number, departure_date, extracted_at, stated_total
