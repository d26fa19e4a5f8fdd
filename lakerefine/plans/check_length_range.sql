SELECT transaction_date, count(*) AS row_count, count(*) FILTER (WHERE NOT coalesce(length(replace(phone, '-', '')) > 7 AND length(replace(phone, '-', '')) < 17, false)) AS violations,
  CASE WHEN count(*) FILTER (WHERE NOT coalesce(length(replace(phone, '-', '')) > 7 AND length(replace(phone, '-', '')) < 17, false)) = 0 THEN 'Passed' ELSE 'Failed' END AS outcome
FROM bronze_records GROUP BY transaction_date
