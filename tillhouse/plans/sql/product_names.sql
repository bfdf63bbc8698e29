-- The smallest known name of each item key that has one.
SELECT i_item_sk AS ss_item_sk, min(i_product_name) AS i_product_name
FROM raw_item
WHERE i_product_name <> 'UNKNOWN'
GROUP BY ALL
