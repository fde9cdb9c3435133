SELECT * FROM listings WHERE listing_id NOT IN (SELECT listing_id FROM winning_changes)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_kind, changed_at) FROM winning_changes WHERE change_kind <> 'delete'
