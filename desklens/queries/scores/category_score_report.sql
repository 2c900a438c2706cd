-- uses: category_confusion_matrix
WITH diagonal AS (
    SELECT
        actual_category AS label,
        tickets AS correct,
        sum(tickets) OVER (PARTITION BY actual_category)::BIGINT AS n,
        sum(tickets) OVER (PARTITION BY predicted_category) AS predicted
    FROM category_confusion_matrix
    QUALIFY actual_category = predicted_category
),
classes AS (
    SELECT
        *,
        coalesce(correct / nullif(predicted, 0), 0) AS p,
        coalesce(correct / nullif(n, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM diagonal
),
report (row_type, label, precision_score, recall_score, f1_score, support) AS (
    SELECT 'class', label, p, r, f, n FROM classes
    UNION ALL
    SELECT 'macro_avg', NULL, avg(p), avg(r), avg(f), sum(n) FROM classes
    UNION ALL
    SELECT 'weighted_avg', NULL, wavg(p, n), wavg(r, n), wavg(f, n), sum(n) FROM classes
    UNION ALL
    SELECT 'accuracy', NULL, sum(correct) / sum(n) AS hits, hits, hits, sum(n) FROM classes
)
SELECT * REPLACE (support::BIGINT AS support) FROM report WHERE support IS NOT NULL
