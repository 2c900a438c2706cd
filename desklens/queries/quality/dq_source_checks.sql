-- uses: dq_null_key_rows dq_duplicate_keys
WITH counted AS (
    SELECT table_name, column_name, 'unique' AS check_type, count(key_value) AS failures
    FROM source_keys LEFT JOIN dq_duplicate_keys USING (table_name, column_name)
    WHERE is_unique
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'not_null', coalesce(sum(occurrences), 0)::BIGINT
    FROM source_keys LEFT JOIN dq_null_key_rows USING (table_name, column_name)
    GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM counted
