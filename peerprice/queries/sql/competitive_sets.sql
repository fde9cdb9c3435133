WITH RECURSIVE links AS (
  SELECT listing_id, true AS is_focal, comp_listing_id AS other FROM match_comparables
  UNION ALL
  SELECT comp_listing_id, false, listing_id FROM match_comparables
), reachable AS (
  SELECT listing_id, is_focal, listing_id AS target FROM links
  UNION
  SELECT l.listing_id, l.is_focal, r.target
  FROM links l JOIN reachable r ON r.listing_id = l.other
  WHERE r.target < l.listing_id
)
SELECT *, count(*) FILTER (is_focal) OVER (PARTITION BY set_id) AS focal_members,
  count(*) FILTER (NOT is_focal) OVER (PARTITION BY set_id) AS comp_members
FROM (SELECT listing_id, is_focal, min(target) AS set_id FROM reachable GROUP BY ALL)
