-- uses: ml_training_set
SELECT
    if(grouping(category) = 1, 'all', 'category') AS scope,
    category,
    count(*) AS examples,
    count(*) FILTER (is_escalated) AS escalated,
    count(*) FILTER (NOT is_escalated) AS not_escalated,
    round(100 * escalated / nullif(count(is_escalated), 0) + 1e-9, 1) AS escalation_rate,
    not_escalated / nullif(escalated, 0) AS positive_class_weight
FROM ml_training_set
GROUP BY ROLLUP (category)
