SELECT DISTINCT transaction_date, strftime(try_strptime(transaction_date, '%Y%m%d'), '%Y-%m-%d') AS run_date FROM bronze_records
