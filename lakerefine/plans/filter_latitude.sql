SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, created_at, updated_at, transaction_date, source_file FROM bronze_records WHERE coalesce((CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) BETWEEN -90 AND 90 AND NOT isnan((CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END)), false)
