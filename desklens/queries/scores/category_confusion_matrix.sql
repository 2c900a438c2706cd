WITH pairs AS (
    SELECT ticket_id, category AS actual_category, predicted_category
    FROM model_scores JOIN tickets USING (ticket_id)
    WHERE category IS NOT NULL AND predicted_category IS NOT NULL
),
seen AS (
    SELECT list_distinct(list(actual_category) || list(predicted_category)) AS labels FROM pairs
),
cells AS (
    SELECT actual_category, unnest(labels) AS predicted_category
    FROM (SELECT unnest(labels) AS actual_category, labels FROM seen)
)
SELECT actual_category, predicted_category, count(ticket_id) AS tickets
FROM cells LEFT JOIN pairs USING (actual_category, predicted_category)
GROUP BY ALL
