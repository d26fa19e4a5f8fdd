SELECT DISTINCT value, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(strip_accents(value), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE'), 'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'), 'ð', 'd'), 'þ', 'th'), 'œ', 'oe'), 'Œ', 'OE'), 'ı', 'i'), '’', ''''), '‘', ''''), '“', '"'), '”', '"'), '–', '-'), '—', '-') AS folded FROM (SELECT city AS value FROM bronze_records UNION ALL SELECT state_province FROM bronze_records) WHERE value IS NOT NULL
