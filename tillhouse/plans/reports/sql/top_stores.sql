-- The three named stores with the most units.
SELECT ss_store_sk, sum(ss_quantity)::BIGINT AS sum_sold, s_store_name
FROM (${fact_lines}) JOIN (${dim_store}) ON ss_store_sk = s_store_sk
WHERE s_store_name <> 'UNKNOWN'
GROUP BY ALL
ORDER BY sum_sold DESC, ss_store_sk, s_store_name
LIMIT 3
