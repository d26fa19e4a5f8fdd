WITH long AS (SELECT transaction_date, 'id' AS column_name, id AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'name' AS column_name, name AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'brewery_type' AS column_name, brewery_type AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'address_1' AS column_name, address_1 AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'address_2' AS column_name, address_2 AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'address_3' AS column_name, address_3 AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'city' AS column_name, city AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'state_province' AS column_name, state_province AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'postal_code' AS column_name, postal_code AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'country' AS column_name, country AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'longitude' AS column_name, longitude AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'latitude' AS column_name, latitude AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'phone' AS column_name, phone AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'website_url' AS column_name, website_url AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'created_at' AS column_name, created_at AS value FROM bronze_records
  UNION ALL SELECT transaction_date, 'updated_at' AS column_name, updated_at AS value FROM bronze_records)
SELECT transaction_date, column_name, count(*) AS row_count, count(*) FILTER (WHERE value IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_matches(value, '^\s*$')) AS empty_count, count(DISTINCT value) AS distinct_count
FROM long GROUP BY ALL
