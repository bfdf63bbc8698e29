-- Each item key's business id, and the smallest key of that id, which stands for the product.
SELECT i_item_sk AS ss_item_sk, min(i_item_id) AS i_item_id,
    min(i_item_sk) OVER (PARTITION BY min(i_item_id)) AS product_sk
FROM raw_item
WHERE i_item_sk IS NOT NULL
GROUP BY i_item_sk
