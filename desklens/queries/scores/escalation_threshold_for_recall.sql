-- uses: escalation_roc_curve
SELECT DISTINCT ON (target_recall_pct)
    target_recall_pct, threshold,
    true_positives + false_positives AS flagged,
    true_positives,
    true_positive_rate AS recall_score,
    true_positives / flagged AS precision_score
FROM (
    SELECT *, unnest([80, 90, 95, 99]) AS target_recall_pct, max(true_positives) OVER () AS total
    FROM escalation_roc_curve
)
WHERE total > 0 AND 100 * true_positives >= target_recall_pct * total
ORDER BY target_recall_pct, threshold DESC
