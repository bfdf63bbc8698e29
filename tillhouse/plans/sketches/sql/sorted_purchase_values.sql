-- The values of all purchases of each store and year, in ascending order.
SELECT ss_store_sk, sale_year, list(paid ORDER BY paid) AS purchases
FROM (
    SELECT ss_store_sk, year(ss_d_date)::INT AS sale_year, ss_ticket_number, sum(ss_net_paid) AS paid
    FROM (${clean_lines})
    GROUP BY ALL
)
GROUP BY ALL
