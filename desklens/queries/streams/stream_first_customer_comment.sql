-- uses: first_customer_comment
FROM first_customer_comment
