-- The business answers with the sampled tables in place of the raw ones.
WITH raw_store_sales AS (${sample_sales_by_ticket}),
    raw_customer AS (${sample_customer}),
    raw_item AS (${sample_item}),
    raw_store AS (${sample_store})
SELECT * FROM (${business_answers})
