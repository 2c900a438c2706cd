-- The Mann-Whitney statistic from mid-ranks.
-- uses: escalation_outcomes
WITH ranked AS (
    SELECT
        is_escalated,
        rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2
            AS mid_rank
    FROM escalation_outcomes
)
SELECT
    count(*) FILTER (is_escalated) AS positives,
    count(*) FILTER (NOT is_escalated) AS negatives,
    (avg(mid_rank) FILTER (is_escalated) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
FROM ranked
