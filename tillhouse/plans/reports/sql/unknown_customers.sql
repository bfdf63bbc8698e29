-- The units of all customers without a known name.
SELECT c_first_name, c_last_name, sum(ss_quantity)::BIGINT AS sum_sold
FROM (${fact_lines}) JOIN (${dim_customer}) ON ss_customer_sk = c_customer_sk
WHERE c_first_name = 'UNKNOWN' AND c_last_name = 'UNKNOWN'
GROUP BY ALL
