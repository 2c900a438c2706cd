-- uses: dq_source_checks dq_staging_checks dq_mart_checks
WITH results AS (
    SELECT 'source' AS layer, failures FROM dq_source_checks
    UNION ALL SELECT 'staging', failures FROM dq_staging_checks
    UNION ALL SELECT 'marts', failures FROM dq_mart_checks
)
SELECT
    layer,
    count(*) AS checks,
    count(*) FILTER (failures = 0) AS passed,
    count(*) FILTER (failures > 0) AS failed,
    sum(failures)::BIGINT AS failures
FROM (FROM results UNION ALL SELECT 'total', failures FROM results)
GROUP BY layer
