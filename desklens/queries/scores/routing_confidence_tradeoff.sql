-- uses: fct_ticket_scores
WITH routes AS (
    SELECT
        unnest(range(10)) / 10 AS min_confidence,
        category_confidence,
        recommended_team = CASE
            WHEN actual_category IN ('billing', 'bug') THEN actual_category
            WHEN actual_category IN ('performance', 'integration') THEN 'technical'
            ELSE 'general'
        END AS is_right
    FROM fct_ticket_scores
    WHERE category_correct IS NOT NULL AND category_confidence IS NOT NULL
)
SELECT
    min_confidence,
    count(*) FILTER (category_confidence >= min_confidence) AS routed,
    round(100 * routed / nullif(count(is_right), 0) + 1e-9, 1) AS routed_pct,
    round(100 * count(*) FILTER (category_confidence >= min_confidence AND is_right)
        / nullif(routed, 0) + 1e-9, 1) AS right_queue_pct
FROM (SELECT range / 10 AS min_confidence FROM range(10)) LEFT JOIN routes USING (min_confidence)
GROUP BY min_confidence
