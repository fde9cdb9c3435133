SELECT
  unnest(['Total focal listings', 'Listings with comparables', 'Listings flagged', 'Flagged TOO HIGH',
          'Flagged TOO LOW', 'Flag rate (%)']) AS metric,
  unnest([total, covered, high + low, high, low,
          round_even((high + low) / nullif(covered, 0) * 100 * 10, 0) / 10]::DOUBLE[]) AS value
FROM (
  SELECT count(*) AS total, count(*) FILTER (flag <> 'NO COMPARABLES') AS covered,
    count(*) FILTER (direction = 'TOO HIGH') AS high, count(*) FILTER (direction = 'TOO LOW') AS low
  FROM flagging_stage
)
