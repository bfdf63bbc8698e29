-- The units of all products without a known name.
SELECT i_product_name, sum(ss_quantity)::BIGINT AS sum_sold
FROM (${fact_lines}) JOIN (${dim_item}) ON ss_item_sk = i_item_sk
WHERE i_product_name = 'UNKNOWN'
GROUP BY ALL
