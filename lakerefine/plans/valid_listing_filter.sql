SELECT id, name, brewery_type, address_1, lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(city), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'þ', 'th'), 'œ', 'oe'), 'Œ', 'OE'), 'ı', 'i'), '’', ''''), '‘', ''''), '“', '"'), '”', '"'), '–', '-'), '—', '-')) AS city, lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(state_province), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'þ', 'th'), 'œ', 'oe'), 'Œ', 'OE'), 'ı', 'i'), '’', ''''), '‘', ''''), '“', '"'), '”', '"'), '–', '-'), '—', '-')) AS state_province, country, (CASE WHEN regexp_matches(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(longitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) AS longitude, (CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) AS latitude, replace(phone, '-', '') AS phone, lower(website_url) AS website_url, strftime(try_strptime(transaction_date, '%Y%m%d'), '%Y-%m-%d') AS transaction_date FROM bronze_records WHERE coalesce((CASE WHEN regexp_matches(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(longitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) BETWEEN -180 AND 180 AND NOT isnan((CASE WHEN regexp_matches(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(longitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END)), false) AND coalesce((CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) BETWEEN -90 AND 90 AND NOT isnan((CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END)), false) AND phone IS NOT NULL AND length(replace(phone, '-', '')) BETWEEN 8 AND 16
