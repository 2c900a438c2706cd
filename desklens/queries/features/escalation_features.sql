-- uses: ml_training_set term_frequencies
WITH weighted AS (
    SELECT
        ticket_id, term,
        occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY ticket_id))
            AS weight
    FROM term_occurrences
    JOIN (FROM term_frequencies ORDER BY term_count DESC, term LIMIT 500) USING (term)
),
listed AS (
    SELECT ticket_id, list(term ORDER BY term) AS terms, list(weight ORDER BY term) AS weights
    FROM weighted
    GROUP BY ticket_id
)
SELECT
    ticket_id,
    (dense_rank() OVER (ORDER BY coalesce(priority, 'None')) - 1)::INTEGER AS priority_code,
    (dense_rank() OVER (ORDER BY coalesce(channel, 'None')) - 1)::INTEGER AS channel_code,
    (dense_rank() OVER (ORDER BY coalesce(category, 'None')) - 1)::INTEGER AS category_code,
    (sla_breached IS TRUE)::INTEGER AS sla_breached,
    is_escalated::INTEGER AS label,
    coalesce(terms, []) AS terms,
    coalesce(weights, []) AS weights
FROM ml_training_set LEFT JOIN listed USING (ticket_id)
