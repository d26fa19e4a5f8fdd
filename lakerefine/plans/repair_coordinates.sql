WITH points AS (
  SELECT id, transaction_date, source_file, (CASE WHEN regexp_matches(replace(longitude, ',', '.'), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(replace(longitude, ',', '.'), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(replace(longitude, ',', '.'), '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) AS x, (CASE WHEN regexp_matches(replace(latitude, ',', '.'), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN CAST(regexp_extract(replace(latitude, ',', '.'), '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN regexp_matches(replace(latitude, ',', '.'), '^\s*NaN\s*$') THEN CAST('NaN' AS DOUBLE) END) AS y,
    lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(state_province), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'þ', 'th'), 'œ', 'oe'), 'Œ', 'OE'), 'ı', 'i'), '’', ''''), '‘', ''''), '“', '"'), '”', '"'), '–', '-'), '—', '-')) AS state_key, lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(city), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'þ', 'th'), 'œ', 'oe'), 'Œ', 'OE'), 'ı', 'i'), '’', ''''), '‘', ''''), '“', '"'), '”', '"'), '–', '-'), '—', '-')) AS city_key
  FROM bronze_records
),
places AS (SELECT DISTINCT state_key, city_key, id, x, y FROM points WHERE state_key <> '' AND city_key <> '' AND coalesce(x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND NOT isnan(x) AND NOT isnan(y), false)),
centres AS (SELECT state_key, city_key, median(x) AS cx, median(y) AS cy FROM places GROUP BY ALL),
judged AS (
  SELECT *, CASE
    WHEN coalesce(x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND NOT isnan(x) AND NOT isnan(y), false) AND (cx IS NULL OR CASE WHEN coalesce(x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND NOT isnan(x) AND NOT isnan(y), false) THEN coalesce(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(cy - y) / 2), 2) + cos(radians(y)) * cos(radians(cy)) * pow(sin(radians(cx - x) / 2), 2)))) <= 100, false) ELSE false END) THEN 'kept'
    WHEN CASE WHEN coalesce(y BETWEEN -180 AND 180 AND x BETWEEN -90 AND 90 AND NOT isnan(y) AND NOT isnan(x), false) THEN coalesce(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(cy - x) / 2), 2) + cos(radians(x)) * cos(radians(cy)) * pow(sin(radians(cx - y) / 2), 2)))) <= 100, false) ELSE false END THEN 'swapped'
    WHEN coalesce(x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND NOT isnan(x) AND NOT isnan(y), false) THEN 'far'
    WHEN cx IS NOT NULL THEN 'filled'
    ELSE 'missing' END AS status
  FROM points LEFT JOIN centres USING (state_key, city_key)
)
SELECT id, transaction_date, source_file,
  CASE status WHEN 'swapped' THEN y WHEN 'filled' THEN cx WHEN 'missing' THEN NULL ELSE x END AS longitude,
  CASE status WHEN 'swapped' THEN x WHEN 'filled' THEN cy WHEN 'missing' THEN NULL ELSE y END AS latitude,
  status
FROM judged
