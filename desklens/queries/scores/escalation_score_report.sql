-- uses: escalation_outcomes
WITH counted AS (
    SELECT
        class,
        count(*) FILTER (is_escalated = class) AS support,
        count(*) FILTER (is_escalated = class AND probability <= 0.5) AS predicted_not_escalated,
        count(*) FILTER (is_escalated = class AND probability > 0.5) AS predicted_escalated,
        count(*) FILTER ((probability > 0.5) = class) AS predicted,
        if(class, predicted_escalated, predicted_not_escalated) AS correct
    FROM (VALUES (false), (true)) AS classes (class)
    LEFT JOIN escalation_outcomes ON class IN (is_escalated, probability > 0.5)
    GROUP BY class
)
SELECT
    class AS is_escalated, support, predicted_not_escalated, predicted_escalated,
    coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
    coalesce(correct / nullif(support, 0), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
        AS f1_score
FROM counted
