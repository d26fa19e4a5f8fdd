SELECT DISTINCT city, state_province, lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(city), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'þ', 'th'), 'œ', 'oe'), 'Œ', 'OE'), 'ı', 'i'), '’', ''''), '‘', ''''), '“', '"'), '”', '"'), '–', '-'), '—', '-')) AS city_key, lower(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(state_province), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'þ', 'th'), 'œ', 'oe'), 'Œ', 'OE'), 'ı', 'i'), '’', ''''), '‘', ''''), '“', '"'), '”', '"'), '–', '-'), '—', '-')) AS state_key FROM bronze_records
