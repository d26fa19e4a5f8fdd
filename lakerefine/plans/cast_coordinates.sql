SELECT id, transaction_date, source_file, (CASE WHEN regexp_matches(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(longitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) AS longitude, (CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) AS latitude FROM bronze_records
