-- How often each word and word pair occurs in each example.
-- uses: comment_terms
SELECT ticket_id, term, count(*) AS occurrences
FROM (SELECT ticket_id, unnest(tokens || bigrams) AS term FROM comment_terms)
GROUP BY ALL
