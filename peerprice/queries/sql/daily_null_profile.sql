SELECT extraction_date, side, field, count(*) AS row_count, count(*) FILTER (source IS NULL) AS missing_count,
  count(*) FILTER (source IS NOT NULL AND parsed IS NULL) AS junk_count
FROM field_values
GROUP BY ALL
