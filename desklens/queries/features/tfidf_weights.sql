-- uses: term_occurrences term_vocabulary
SELECT
    ticket_id, term,
    occurrences AS term_count,
    occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY ticket_id)) AS weight
FROM term_occurrences JOIN term_vocabulary USING (term)
