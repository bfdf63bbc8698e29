-- The item versions that no sale line refers to.
SELECT * FROM raw_item
WHERE NOT EXISTS (SELECT 1 FROM raw_store_sales WHERE coalesce(ss_item_sk, -1) = i_item_sk)
