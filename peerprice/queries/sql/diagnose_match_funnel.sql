SELECT
  count(*) FILTER (is_focal) AS focal_rows,
  count(*) FILTER (NOT is_focal) AS comp_rows,
  count(*) FILTER (is_focal AND dep_min IS NULL) AS focal_null_dep_min,
  count(*) FILTER (NOT is_focal AND dep_min IS NULL) AS comp_null_dep_min,
  count(*) FILTER (is_focal AND duration IS NULL) AS focal_null_duration,
  count(*) FILTER (NOT is_focal AND duration IS NULL) AS comp_null_duration,
  count(*) FILTER (is_focal AND rating IS NULL) AS focal_null_rating,
  count(*) FILTER (NOT is_focal AND rating IS NULL) AS comp_null_rating,
  count(*) FILTER (NOT is_focal AND reviews IS NULL) AS comp_null_reviews,
  count(*) FILTER (NOT is_focal AND reviews >= 50) AS comp_reviewed,
  (SELECT count(*) FROM strict_gaps) AS key_pairs,
  (SELECT count(*) FROM strict_gaps g WHERE g.dep_min <= 90) AS after_time,
  (SELECT count(*) FROM strict_gaps g WHERE g.dep_min <= 90 AND g.duration <= 45) AS after_duration,
  (SELECT count(*) FROM strict_gaps g WHERE g.dep_min <= 90 AND g.duration <= 45 AND g.rating <= 0.3) AS after_rating
FROM strict_listings
