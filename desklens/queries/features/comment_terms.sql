-- uses: ml_training_set
WITH words AS (
    SELECT ticket_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (
        SELECT ticket_id, regexp_extract_all(lower(first_comment), '[\p{L}\p{N}_]{2,}') AS found
        FROM ml_training_set
    )
),
kept AS (
    SELECT *, word || ' ' || lead(word) OVER (PARTITION BY ticket_id ORDER BY place) AS pair
    FROM words ANTI JOIN stop_words USING (word)
)
SELECT
    ticket_id,
    coalesce(list(word ORDER BY place) FILTER (word IS NOT NULL), []) AS tokens,
    coalesce(list(pair ORDER BY place) FILTER (pair IS NOT NULL), []) AS bigrams
FROM ml_training_set LEFT JOIN kept USING (ticket_id)
GROUP BY ticket_id
