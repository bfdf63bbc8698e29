-- The fact by day and customer.
SELECT ss_d_date, ss_customer_sk, count(*) AS count_ss_item_sk,
    count(DISTINCT ss_item_sk) AS cnt_dist_ss_item_sk,
    count(DISTINCT ss_store_sk) AS cnt_dist_ss_store_sk,
    count(DISTINCT ss_ticket_number) AS cnt_dist_ss_ticket_number,
    ${rollup_measures}
FROM (${fact_lines})
GROUP BY ss_d_date, ss_customer_sk
