SELECT operator_name, folded_name,
  first(operator_name) OVER (PARTITION BY folded_name ORDER BY row_count DESC, operator_name) AS main_spelling,
  row_count, folded_name = 'focal' AND operator_name <> 'Focal' AS is_missed_focal
FROM (
  SELECT operator_name, count(*) AS row_count,
    lower(trim(regexp_replace(operator_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS folded_name
  FROM listings
  WHERE operator_name IS NOT NULL
  GROUP BY operator_name
)
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
