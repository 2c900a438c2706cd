-- uses: fct_tickets fct_ticket_scores
WITH both_marts AS (
    SELECT created_at, 'ticket' AS kind,
        ticket_id NOT IN (SELECT ticket_id FROM fct_ticket_scores) AS unmatched
    FROM fct_tickets
    UNION ALL BY NAME
    SELECT created_at, 'score' AS kind, category_correct, is_high_value_at_risk,
        ticket_id NOT IN (SELECT ticket_id FROM fct_tickets) AS unmatched
    FROM fct_ticket_scores
)
SELECT
    strftime(created_at, '%Y-%m') AS month,
    count(*) FILTER (kind = 'ticket') AS tickets,
    count(*) FILTER (kind = 'ticket' AND unmatched) AS unscored_tickets,
    count(*) FILTER (kind = 'score') AS scores,
    count(*) FILTER (kind = 'score' AND unmatched) AS unknown_tickets,
    count(*) FILTER (category_correct) AS correct_categories,
    count(*) FILTER (is_high_value_at_risk) AS high_value_at_risk
FROM both_marts
GROUP BY month
