-- The stores' moving averages over the current lines.
WITH raw_store_sales AS (${current_lines})
SELECT * FROM (${store_quantity_ma})
