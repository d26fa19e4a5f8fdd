WITH days AS (SELECT transaction_date, row_number() OVER (ORDER BY transaction_date) AS ix FROM (SELECT DISTINCT transaction_date FROM bronze_records)),
per_id AS (SELECT id, min(transaction_date) AS first_day, max(transaction_date) AS last_day, count(DISTINCT transaction_date)::INT AS days_present FROM bronze_records GROUP BY id)
SELECT p.id, p.first_day, p.last_day, p.days_present, (l.ix - f.ix + 1 - p.days_present)::INT AS days_missing
FROM per_id p JOIN days f ON f.transaction_date = p.first_day JOIN days l ON l.transaction_date = p.last_day
