-- The change that decides each changed listing.
SELECT * FROM listing_changes
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) = 1
