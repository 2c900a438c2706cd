-- Counts and inverse document frequency of every term.
-- uses: term_occurrences
SELECT
    term,
    sum(occurrences)::BIGINT AS term_count,
    count(*) AS document_count,
    ln((1 + (SELECT count(*) FROM ml_training_set)) / (1 + count(*))) + 1 AS idf
FROM term_occurrences
GROUP BY term
