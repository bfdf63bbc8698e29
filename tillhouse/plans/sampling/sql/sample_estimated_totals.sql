-- Each store's totals scaled up from the ticket sample, with the standard error of its takings.
SELECT ss_store_sk, count(*) AS sampled_tickets, (50 * sum(quantity))::BIGINT AS est_quantity,
    (50 * sum(net_paid))::DECIMAL(17, 2) AS est_net_paid,
    sqrt(50 * 49 * sum(net_paid::DOUBLE ** 2)) AS net_paid_stderr
FROM (
    SELECT coalesce(ss_store_sk, -1) AS ss_store_sk, ss_ticket_number,
        sum(coalesce(ss_quantity, 0)) AS quantity, sum(coalesce(ss_net_paid, 0)) AS net_paid
    FROM (${sample_sales_by_ticket})
    GROUP BY ALL
)
GROUP BY ALL
