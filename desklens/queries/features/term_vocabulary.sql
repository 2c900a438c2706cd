-- uses: term_frequencies
SELECT
    term,
    row_number() OVER (ORDER BY term_count DESC, term)::INTEGER AS rank,
    term_count, document_count, idf
FROM term_frequencies
WHERE document_count >= 2
QUALIFY rank <= 5000
