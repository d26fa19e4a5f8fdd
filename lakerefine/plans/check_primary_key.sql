SELECT transaction_date, count(*) AS row_count, count(*) - count(DISTINCT id) AS violations,
  CASE WHEN count(*) - count(DISTINCT id) = 0 THEN 'Passed' ELSE 'Failed' END AS outcome FROM bronze_records GROUP BY transaction_date
