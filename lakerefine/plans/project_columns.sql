SELECT id, name, brewery_type, address_1, city, state_province, country, longitude, latitude, phone, website_url FROM bronze_records
