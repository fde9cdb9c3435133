SELECT * REPLACE (dep_delta::INTEGER AS dep_delta)
FROM candidate_pairs
WHERE dep_delta <= 90 AND duration_delta <= 45 AND rating_delta <= 0.5
