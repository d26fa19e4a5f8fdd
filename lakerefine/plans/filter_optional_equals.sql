SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, created_at, updated_at, transaction_date, source_file FROM bronze_records
