-- Lines per dimension, month and reason why they do or don't find a named member.
WITH member_names AS (
    SELECT 'ss_item_sk' AS key_column, i_item_sk AS key_value, i_product_name AS label FROM raw_item
    UNION ALL SELECT 'ss_store_sk', s_store_sk, s_store_name FROM raw_store
    UNION ALL SELECT 'ss_customer_sk', c_customer_sk, unnest([c_first_name, c_last_name]) FROM raw_customer
), members AS (
    SELECT key_column, key_value, count(*) AS labels, count(nullif(label, 'UNKNOWN')) AS known
    FROM member_names
    GROUP BY ALL
), causes AS (
    SELECT split_part(key_column, '_', 2) AS dimension_name,
        date_trunc('month', coalesce(d_date, DATE '1990-01-01'))::DATE AS sale_month,
        CASE WHEN key_value IS NULL THEN 'null_key' WHEN labels IS NULL THEN 'orphan'
            WHEN known = 0 THEN 'unnamed' WHEN known = labels THEN 'named' ELSE 'partly_named' END AS cause,
        count(*) AS line_count, sum(quantity)::BIGINT AS quantity
    FROM (${line_keys}) LEFT JOIN members USING (key_column, key_value)
    WHERE key_column <> 'ss_sold_date_sk'
    GROUP BY ALL
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY dimension_name, sale_month) AS line_share FROM causes
