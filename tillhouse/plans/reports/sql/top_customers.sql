-- The twenty named customers with the most units.
SELECT ss_customer_sk, sum(ss_quantity)::BIGINT AS sum_sold, c_first_name, c_last_name
FROM (${fact_lines}) JOIN (${dim_customer}) ON ss_customer_sk = c_customer_sk
WHERE c_first_name <> 'UNKNOWN' AND c_last_name <> 'UNKNOWN'
GROUP BY ALL
ORDER BY sum_sold DESC, ss_customer_sk, c_first_name, c_last_name
LIMIT 20
