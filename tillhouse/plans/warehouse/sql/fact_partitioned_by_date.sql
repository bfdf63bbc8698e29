-- Rows, tickets, units and takings of each sale date in the fact.
SELECT ss_d_date, count(*) AS row_count, count(DISTINCT ss_ticket_number) AS ticket_count,
    sum(ss_quantity)::BIGINT AS quantity, sum(ss_net_paid)::DECIMAL(17, 2) AS net_paid
FROM (${fact_lines})
GROUP BY ALL
