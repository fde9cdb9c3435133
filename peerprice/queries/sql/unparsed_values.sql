SELECT field, regexp_replace(source, '[0-9]+', '9', 'g') AS shape, count(*) AS row_count,
  arg_min(source, listing_id) AS example
FROM field_values
WHERE source IS NOT NULL AND parsed IS NULL
GROUP BY ALL
