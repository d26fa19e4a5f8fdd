SELECT transaction_date, source_file, count(*) AS records, count(DISTINCT id) AS distinct_ids,
  (count(*) OVER (PARTITION BY transaction_date))::INT AS files_that_day
FROM bronze_records GROUP BY transaction_date, source_file
