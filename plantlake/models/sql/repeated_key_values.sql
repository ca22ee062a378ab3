-- The values that fail a uniqueness check.
SELECT model, column_name, value AS unique_field, count(*) AS n_records
FROM checked_values
WHERE column_name <> 'code_of' AND value IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
