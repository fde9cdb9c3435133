SELECT if(operator_name = 'Focal', 'focal', 'competitor') AS side, count(*) AS side_rows FROM listings GROUP BY ALL
