-- uses: raw_cells source_keys
SELECT table_name, column_name, row_id, count(*) AS occurrences
FROM raw_cells JOIN source_keys USING (table_name, column_name)
WHERE value IS NULL
GROUP BY ALL
