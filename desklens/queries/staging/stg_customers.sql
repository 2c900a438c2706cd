SELECT
    customer_id, company_name, contact_name, email, plan, country,
    if(isnan(mrr), NULL, mrr) AS mrr,
    try_cast(regexp_extract(created_at || 'Z', '^\d{4}-.{5}[T ].{8}[.\d]*(Z|[+-].{5})')
        AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
FROM customers
