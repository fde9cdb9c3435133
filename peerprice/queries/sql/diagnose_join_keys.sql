WITH numbered AS (
  SELECT *, if(operator_name = 'Focal', 'focal', 'competitor') AS side,
    row_number() OVER (PARTITION BY side ORDER BY listing_id)::INTEGER AS position,
    count(*) OVER (PARTITION BY side) AS side_rows
  FROM listings
), cells AS (
  SELECT side,
    unnest(['route_number', 'departure_date', 'departure_time', 'is_ac', 'is_seater', 'is_sleeper']) AS column_name,
    position,
    unnest([route_number::VARCHAR, departure_date::VARCHAR, departure_time, is_ac, is_seater, is_sleeper]) AS raw_value,
    unnest(['bigint', 'date', 'string', 'string', 'string', 'string']) AS column_type,
    side_rows
  FROM numbered
)
SELECT * FROM cells
WHERE position <= if(column_name = 'departure_time', 10, 5)
  AND (side = 'competitor' OR column_name NOT IN ('is_seater', 'is_sleeper'))
