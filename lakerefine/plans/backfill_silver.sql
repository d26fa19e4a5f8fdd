WITH clean AS (SELECT id, name, brewery_type, address_1, city, state_province, country, longitude, latitude, phone, website_url, transaction_date FROM (SELECT *, row_number() OVER (PARTITION BY transaction_date, id ORDER BY name ASC NULLS LAST, brewery_type ASC NULLS LAST, address_1 ASC NULLS LAST, city ASC NULLS LAST, state_province ASC NULLS LAST, country ASC NULLS LAST, longitude ASC NULLS LAST, latitude ASC NULLS LAST, phone ASC NULLS LAST, website_url ASC NULLS LAST) AS rn FROM (SELECT id, name, brewery_type, address_1, lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(city), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'þ', 'th'), 'œ', 'oe'), 'Œ', 'OE'), 'ı', 'i'), '’', ''''), '‘', ''''), '“', '"'), '”', '"'), '–', '-'), '—', '-')) AS city, lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(state_province), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'þ', 'th'), 'œ', 'oe'), 'Œ', 'OE'), 'ı', 'i'), '’', ''''), '‘', ''''), '“', '"'), '”', '"'), '–', '-'), '—', '-')) AS state_province, country, (CASE WHEN regexp_matches(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(longitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) AS longitude, (CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) AS latitude, replace(phone, '-', '') AS phone, lower(website_url) AS website_url, strftime(try_strptime(transaction_date, '%Y%m%d'), '%Y-%m-%d') AS transaction_date FROM bronze_records WHERE coalesce((CASE WHEN regexp_matches(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(longitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) BETWEEN -180 AND 180 AND NOT isnan((CASE WHEN regexp_matches(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(longitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END)), false) AND coalesce((CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) BETWEEN -90 AND 90 AND NOT isnan((CASE WHEN regexp_matches(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(latitude, '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END)), false) AND phone IS NOT NULL AND length(replace(phone, '-', '')) BETWEEN 8 AND 16)) WHERE rn = 1),
counts AS (SELECT transaction_date, brewery_type, state_province, city, count(*) AS brewery_count FROM clean GROUP BY ALL),
silver_rules AS (SELECT transaction_date, count(*) AS row_count,
  count(*) - count(DISTINCT id) AS v_pk,
  count(*) FILTER (WHERE name IS NULL) AS v_name,
  count(*) FILTER (WHERE NOT coalesce(longitude BETWEEN -180 AND 180 AND NOT isnan(longitude), false)) AS v_lon,
  count(*) FILTER (WHERE NOT coalesce(latitude BETWEEN -90 AND 90 AND NOT isnan(latitude), false)) AS v_lat,
  count(*) FILTER (WHERE NOT coalesce(length(phone) > 7 AND length(phone) < 17, false)) AS v_phone
FROM clean GROUP BY transaction_date),
gold_rules AS (SELECT transaction_date, count(*) AS row_count,
  count(*) - count(DISTINCT CASE WHEN brewery_type IS NOT NULL AND state_province IS NOT NULL AND city IS NOT NULL THEN struct_pack(brewery_type, state_province, city) END) AS v_key,
  count(*) FILTER (WHERE brewery_type IS NULL) AS v_type,
  count(*) FILTER (WHERE state_province IS NULL) AS v_state,
  count(*) FILTER (WHERE city IS NULL) AS v_city
FROM counts GROUP BY transaction_date),
published_silver AS (SELECT c.* FROM clean c JOIN silver_rules s USING (transaction_date) WHERE s.v_pk + s.v_name + s.v_lon + s.v_lat + s.v_phone = 0)
SELECT id, name, brewery_type, address_1, city, state_province, country, longitude, latitude, phone, website_url, transaction_date FROM published_silver
