-- The four features by which customers are segmented.
SELECT ss_customer_sk, ln(count(DISTINCT ss_ticket_number)) AS log_tickets,
    ln(count(*) / count(DISTINCT ss_ticket_number)) AS log_basket,
    ln(1 + greatest(coalesce(sum(ss_net_paid), 0), 0)) AS log_spend,
    count(*) FILTER (ss_sales_price < ss_list_price) / count(*) AS discount_share
FROM raw_store_sales
WHERE ss_customer_sk IS NOT NULL
GROUP BY ALL
