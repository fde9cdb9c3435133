SELECT context_id, c.route_number, c.departure_date, departure_time, load_factor, rank_num, total_listings,
  c.available_seats, c.total_seats, rank_cutoff, is_top_rank
FROM demand_context c JOIN listings USING (listing_id)
WHERE listing_id = context_id
