-- The dimension keys that several rows hold, and the sale lines that name them.
SELECT 'raw_customer' AS table_name, c_customer_sk AS key_value, count(*) AS row_count,
    count(DISTINCT member) AS distinct_rows,
    (SELECT count(*) FROM raw_store_sales WHERE ss_customer_sk = c_customer_sk) AS line_count
FROM raw_customer member GROUP BY c_customer_sk HAVING count(c_customer_sk) > 1
UNION ALL
SELECT 'raw_item', i_item_sk, count(*), count(DISTINCT member),
    (SELECT count(*) FROM raw_store_sales WHERE ss_item_sk = i_item_sk)
FROM raw_item member GROUP BY i_item_sk HAVING count(i_item_sk) > 1
UNION ALL
SELECT 'raw_store', s_store_sk, count(*), count(DISTINCT member),
    (SELECT count(*) FROM raw_store_sales WHERE ss_store_sk = s_store_sk)
FROM raw_store member GROUP BY s_store_sk HAVING count(s_store_sk) > 1
