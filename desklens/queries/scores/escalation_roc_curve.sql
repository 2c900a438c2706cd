-- uses: escalation_outcomes
SELECT DISTINCT
    probability AS threshold,
    count(*) FILTER (is_escalated) OVER at_least AS true_positives,
    count(*) FILTER (NOT is_escalated) OVER at_least AS false_positives,
    true_positives / nullif(count(*) FILTER (is_escalated) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(count(*) FILTER (NOT is_escalated) OVER (), 0) AS false_positive_rate
FROM escalation_outcomes
WINDOW at_least AS (ORDER BY probability DESC)
