SELECT
  (SELECT count(*) FROM normalize_listings WHERE is_focal) AS focal_rows,
  (SELECT count(*) FROM normalize_listings WHERE NOT is_focal) AS competitor_rows,
  (SELECT count(*) FROM match_comparables) AS pair_count,
  100 * avg((pool_size > 0)::INTEGER) AS coverage_pct,
  100 * avg((flag = 'FLAGGED')::INTEGER) FILTER (pool_size > 0) AS flagged_pct,
  median(price_diff_pct) FILTER (isfinite(price_diff_pct)) AS median_diff_pct,
  count(*) FILTER (severity = 'CRITICAL') AS critical_count
FROM flagging_stage
