-- Each watched field of each listing, as delivered and as parsed.
SELECT listing_id, n.extracted_at::DATE AS extraction_date, if(is_focal, 'focal', 'competitor') AS side,
  unnest(['dep_min', 'search_rank', 'price', 'rating', 'reviews', 'duration',
          'available_seats', 'total_seats']) AS field,
  unnest([l.departure_time, srp_rank, weighted_average_price, total_ratings, number_of_reviews, journey_duration_min,
          l.available_seats, l.total_seats]) AS source,
  unnest([dep_min, search_rank, price, rating, reviews, duration, n.available_seats, n.total_seats]) AS parsed
FROM listings l JOIN normalize_listings n USING (listing_id)
