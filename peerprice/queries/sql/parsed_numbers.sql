-- Every text that occurs as a measure or an indicator and is a finite number.
SELECT DISTINCT text, try_cast(text AS DOUBLE) AS value
FROM (
  SELECT unnest([is_ac, is_seater, is_sleeper, weighted_average_price, total_ratings, number_of_reviews,
                 journey_duration_min, available_seats, total_seats]) AS text
  FROM listings
)
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
  AND isfinite(try_cast(text AS DOUBLE))
