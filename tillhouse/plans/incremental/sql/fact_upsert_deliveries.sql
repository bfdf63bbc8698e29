-- The sales fact over the current lines.
WITH raw_store_sales AS (${current_lines})
SELECT * FROM (${fact_store_sales})
