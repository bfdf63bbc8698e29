-- Every product name with its first delivery and its key: its hash, moved up past earlier names with that hash.
WITH product_names AS (
    SELECT coalesce(i_product_name, 'UNKNOWN') AS product_name, min(delivery_no) AS first_delivery
    FROM (SELECT *, 0 AS delivery_no FROM raw_item UNION ALL SELECT * FROM raw_item_delta)
    GROUP BY ALL
)
SELECT product_name,
    CASE WHEN product_name = 'UNKNOWN' THEN -1 ELSE bucket + (row_number() OVER queue - 1) * 4294967296 END
        AS product_name_sk,
    first_delivery
FROM (SELECT *, ('0x' || left(md5(product_name), 8))::BIGINT AS bucket FROM product_names)
WINDOW queue AS (PARTITION BY bucket ORDER BY first_delivery, product_name)
