SELECT source_file, min(transaction_date) AS transaction_date, min(landed_at) AS landed_at,
  datediff('day', strptime(min(transaction_date), '%Y%m%d')::DATE, (min(landed_at) AT TIME ZONE 'UTC')::DATE)::INT AS days_late, count(*) AS lines
FROM bronze_lines GROUP BY source_file HAVING datediff('day', strptime(min(transaction_date), '%Y%m%d')::DATE, (min(landed_at) AT TIME ZONE 'UTC')::DATE) > 0
