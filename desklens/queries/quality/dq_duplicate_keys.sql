-- uses: raw_cells source_keys
SELECT table_name, column_name, value AS key_value, count(*) AS occurrences
FROM raw_cells JOIN source_keys USING (table_name, column_name)
WHERE is_unique AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
