-- The answers to the six business questions in one table.
WITH answers (question, member_key, member_name, last_name, sum_sold) AS (
    SELECT 'top_products', ss_item_sk, i_product_name, NULL, sum_sold FROM (${top_products})
    UNION ALL SELECT 'top_stores', ss_store_sk, s_store_name, NULL, sum_sold FROM (${top_stores})
    UNION ALL SELECT 'top_customers', ss_customer_sk, c_first_name, c_last_name, sum_sold FROM (${top_customers})
    UNION ALL SELECT 'unknown_products', NULL, i_product_name, NULL, sum_sold FROM (${unknown_products})
    UNION ALL SELECT 'unknown_stores', NULL, s_store_name, NULL, sum_sold FROM (${unknown_stores})
    UNION ALL SELECT 'unknown_customers', NULL, c_first_name, c_last_name, sum_sold FROM (${unknown_customers})
)
SELECT question,
    row_number() OVER (PARTITION BY question ORDER BY sum_sold DESC, member_key, member_name, last_name)::INT AS place,
    member_key, member_name, last_name, sum_sold
FROM answers
