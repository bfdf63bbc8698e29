-- The key of every raw dimension row, with the sale line column that refers to it.
SELECT 'raw_customer' AS table_name, 'ss_customer_sk' AS key_column, c_customer_sk AS key_value FROM raw_customer
UNION ALL SELECT 'raw_item', 'ss_item_sk', i_item_sk FROM raw_item
UNION ALL SELECT 'raw_store', 'ss_store_sk', s_store_sk FROM raw_store
UNION ALL SELECT 'raw_date_dim', 'ss_sold_date_sk', d_date_sk FROM raw_date_dim
