SELECT id, transaction_date, source_file, replace(phone, '-', '') AS phone FROM bronze_records
