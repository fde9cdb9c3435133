SELECT route_number, row_number() OVER ranking AS position, flag_rows, with_comparables, too_high, too_low, critical,
  critical / nullif(sum(critical) OVER (), 0) AS critical_share,
  sum(critical) OVER ranking / nullif(sum(critical) OVER (), 0) AS cumulative_share
FROM (
  SELECT route_number, count(*) AS flag_rows, count(*) FILTER (flag <> 'NO COMPARABLES') AS with_comparables,
    count(*) FILTER (direction = 'TOO HIGH') AS too_high, count(*) FILTER (direction = 'TOO LOW') AS too_low,
    count(*) FILTER (severity = 'CRITICAL') AS critical
  FROM flagging_stage
  WHERE route_number IS NOT NULL
  GROUP BY route_number
)
WINDOW ranking AS (ORDER BY critical DESC, route_number)
