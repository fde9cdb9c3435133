-- Listings as the strict diagnosis reads them: only times of exactly two fields count.
SELECT * REPLACE (CASE WHEN len(string_split(departure_time, ':')) = 2 THEN dep_min END AS dep_min)
FROM normalize_listings
