SELECT id, transaction_date, source_file, lower(website_url) AS website_url FROM bronze_records
