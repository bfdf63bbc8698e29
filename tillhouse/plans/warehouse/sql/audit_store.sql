-- The store versions that no sale line refers to.
SELECT * FROM raw_store
WHERE NOT EXISTS (SELECT 1 FROM raw_store_sales WHERE coalesce(ss_store_sk, -1) = s_store_sk)
