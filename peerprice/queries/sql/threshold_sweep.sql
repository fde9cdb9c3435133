SELECT base_pct, min_gap, count(*) FILTER (above > 0) AS too_high, count(*) FILTER (below > 0) AS too_low,
  count(*) FILTER (above > 30 OR below > 30) AS critical
FROM (
  SELECT base_pct, min_gap,
    CASE WHEN price_diff > min_gap THEN price_diff_pct - (upper_pct - 15 + base_pct) END AS above,
    CASE WHEN price_diff < -min_gap THEN -price_diff_pct - (lower_pct - 15 + base_pct) END AS below
  FROM (SELECT * FROM (VALUES (10), (15), (20), (25)) AS a(base_pct), (VALUES (0), (50), (75), (150)) AS b(min_gap))
  LEFT JOIN flagging_stage ON true
)
GROUP BY ALL
