-- The ten named products with the most units.
SELECT ss_item_sk, sum(ss_quantity)::BIGINT AS sum_sold, i_product_name
FROM (${fact_lines}) JOIN (${dim_item}) ON ss_item_sk = i_item_sk
WHERE i_product_name <> 'UNKNOWN'
GROUP BY ALL
ORDER BY sum_sold DESC, ss_item_sk, i_product_name
LIMIT 10
