-- Lines, customers and tickets by store and month, by either and overall, counted exactly.
SELECT ss_store_sk, date_trunc('month', ss_d_date)::DATE AS sale_month, count(*) AS line_count,
    count(DISTINCT ss_customer_sk) AS customer_count, count(DISTINCT ss_ticket_number) AS ticket_count
FROM (${clean_lines})
GROUP BY CUBE (1, 2)
HAVING count(*) > 0
