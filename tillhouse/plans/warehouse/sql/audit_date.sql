-- The days that no sale line refers to.
SELECT * FROM raw_date_dim
WHERE NOT EXISTS (SELECT 1 FROM raw_store_sales WHERE coalesce(ss_sold_date_sk, -1) = d_date_sk)
