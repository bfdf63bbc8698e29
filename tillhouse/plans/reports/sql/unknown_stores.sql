-- The units of all stores without a known name.
SELECT s_store_name, sum(ss_quantity)::BIGINT AS sum_sold
FROM (${fact_lines}) JOIN (${dim_store}) ON ss_store_sk = s_store_sk
WHERE s_store_name = 'UNKNOWN'
GROUP BY ALL
