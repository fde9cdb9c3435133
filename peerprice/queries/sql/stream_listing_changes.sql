SELECT listing_id, change_id,
  (SELECT count(DISTINCT c.change_id) FROM listing_changes c WHERE c.listing_id = w.listing_id) AS changes,
  CASE WHEN change_kind = 'delete' THEN 'deleted'
       WHEN listing_id IN (SELECT listing_id FROM listings) THEN 'updated'
       ELSE 'inserted' END AS outcome,
  CASE WHEN change_kind <> 'delete' THEN departure_date END AS departure_date,
  CASE WHEN change_kind <> 'delete' THEN weighted_average_price END AS weighted_average_price
FROM winning_changes w
