WITH sided AS (
  SELECT *, if(is_focal, 'focal', 'competitor') AS side FROM normalize_listings
), shared_markets AS (
  SELECT route_number, departure_date FROM sided GROUP BY route_number, departure_date HAVING count(DISTINCT side) = 2
), shared_blocks AS (
  SELECT route_number, departure_date, product, min(listing_id) FILTER (is_focal) AS first_id
  FROM sided GROUP BY ALL HAVING count(DISTINCT side) = 2
), sections AS (
  SELECT 'product' AS section, side, product, count(*) AS n,
    row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, product) AS position
  FROM sided GROUP BY side, product
  UNION ALL BY NAME
  SELECT 'route' AS section, side, route_number,
    row_number() OVER (PARTITION BY side ORDER BY route_number NULLS LAST) AS position
  FROM sided GROUP BY side, route_number
  UNION ALL BY NAME
  SELECT 'date' AS section, side, departure_date,
    row_number() OVER (PARTITION BY side ORDER BY min(listing_id)) AS position
  FROM sided GROUP BY side, departure_date
  UNION ALL BY NAME
  SELECT 'route_date' AS section, 'both' AS side, 1 AS position, count(*) AS n FROM shared_markets
  UNION ALL BY NAME
  SELECT 'route_date_product' AS section, 'both' AS side, 1 AS position, count(*) AS n FROM shared_blocks
  UNION ALL BY NAME
  SELECT 'shared_key' AS section, 'both' AS side, row_number() OVER (ORDER BY first_id) AS position, *
  FROM shared_blocks
)
SELECT section, side, position::INTEGER AS position, route_number, departure_date, product, n
FROM sections
WHERE position <= if(section = 'date', 5, 10)
