SELECT count(*) AS comp_rows, count(*) FILTER (reviews >= 50) AS comp_reviewed
FROM normalize_listings
WHERE NOT is_focal
