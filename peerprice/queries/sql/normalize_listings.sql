SELECT
  listing_id, route_number, departure_date, departure_time, operator_name, bus_type, extracted_at,
  coalesce(operator_name = 'Focal', false) AS is_focal,
  try_cast(regexp_extract(srp_rank, '([0-9]+)/', 1) AS INTEGER) AS search_rank,
  try_cast(regexp_extract(srp_rank, '([0-9]+)/([0-9]+)', 1) AS INTEGER) AS rank_num,
  try_cast(regexp_extract(srp_rank, '([0-9]+)/([0-9]+)', 2) AS INTEGER) AS total_listings,
  try_cast(
    60::BIGINT * try_cast(regexp_extract(split_part(departure_time, ':', 1), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    + try_cast(regexp_extract(split_part(departure_time, ':', 2), '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
    AS INTEGER) AS dep_min,
  CASE WHEN ac.value = 1 THEN 'AC_' ELSE 'NonAC_' END
    || CASE WHEN seater.value = 1 AND sleeper.value = 1 THEN 'Mixed'
            WHEN seater.value = 1 THEN 'Seater'
            WHEN sleeper.value = 1 THEN 'Sleeper'
            ELSE 'Unknown' END AS product,
  fare.value AS price, stars.value AS rating, votes.value AS reviews, minutes.value AS duration,
  unsold.value AS available_seats, seats.value AS total_seats,
  CASE WHEN seats.value <> 0 THEN (seats.value - unsold.value) / seats.value
       WHEN seats.value = 0 AND unsold.value <> 0 THEN -unsold.value * 'inf'::DOUBLE END AS load_factor
FROM listings l
LEFT JOIN parsed_numbers ac ON ac.text = l.is_ac
LEFT JOIN parsed_numbers seater ON seater.text = l.is_seater
LEFT JOIN parsed_numbers sleeper ON sleeper.text = l.is_sleeper
LEFT JOIN parsed_numbers fare ON fare.text = l.weighted_average_price
LEFT JOIN parsed_numbers stars ON stars.text = l.total_ratings
LEFT JOIN parsed_numbers votes ON votes.text = l.number_of_reviews
LEFT JOIN parsed_numbers minutes ON minutes.text = l.journey_duration_min
LEFT JOIN parsed_numbers unsold ON unsold.text = l.available_seats
LEFT JOIN parsed_numbers seats ON seats.text = l.total_seats
