-- The raw sale lines with their date, if they have one, and their product. An orphan key is its own product.
SELECT line.*, d_date AS ss_d_date, coalesce(product_sk, ss_item_sk) AS product_sk, i_item_id
FROM raw_store_sales line
LEFT JOIN raw_date_dim ON ss_sold_date_sk = d_date_sk
LEFT JOIN (${item_products}) USING (ss_item_sk)
