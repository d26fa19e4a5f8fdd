SELECT *, CASE WHEN violations = 0 THEN 'Passed' ELSE 'Failed' END AS outcome FROM (SELECT transaction_date, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS violations FROM bronze_records GROUP BY transaction_date
UNION ALL SELECT transaction_date, 'brewery_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE brewery_type IS NULL) AS violations FROM bronze_records GROUP BY transaction_date
UNION ALL SELECT transaction_date, 'state_province' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE state_province IS NULL) AS violations FROM bronze_records GROUP BY transaction_date
UNION ALL SELECT transaction_date, 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE city IS NULL) AS violations FROM bronze_records GROUP BY transaction_date)
