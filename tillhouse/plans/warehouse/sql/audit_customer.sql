-- The customers that no sale line refers to.
SELECT * FROM raw_customer
WHERE NOT EXISTS (SELECT 1 FROM raw_store_sales WHERE coalesce(ss_customer_sk, -1) = c_customer_sk)
