-- Whether each dimension's key is unique; wrapping a key in a list makes null count as a value.
SELECT *, row_count = distinct_keys AS is_unique
FROM (
    SELECT 'raw_customer' AS table_name, 'c_customer_sk' AS key_column, count(*) AS row_count,
        count(DISTINCT [c_customer_sk]) AS distinct_keys
    FROM raw_customer
    UNION ALL SELECT 'raw_date_dim', 'd_date_id', count(*), count(DISTINCT [d_date_id]) FROM raw_date_dim
    UNION ALL SELECT 'raw_item', 'i_item_sk', count(*), count(DISTINCT [i_item_sk]) FROM raw_item
    UNION ALL SELECT 'raw_store', 's_store_sk', count(*), count(DISTINCT [s_store_sk]) FROM raw_store
)
