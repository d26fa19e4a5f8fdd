SELECT *, CASE WHEN violations = 0 THEN 'Passed' ELSE 'Failed' END AS outcome FROM (SELECT transaction_date, 'longitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE NOT coalesce((CASE WHEN regexp_matches(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(longitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) BETWEEN -180 AND 180 AND NOT isnan((CASE WHEN regexp_matches(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(longitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END)), false)) AS violations FROM bronze_records GROUP BY transaction_date
UNION ALL SELECT transaction_date, 'latitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE NOT coalesce((CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) BETWEEN -90 AND 90 AND NOT isnan((CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END)), false)) AS violations FROM bronze_records GROUP BY transaction_date)
