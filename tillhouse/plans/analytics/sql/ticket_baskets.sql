-- One row per ticket.
SELECT ss_ticket_number, coalesce(min(ss_store_sk), -1) AS ss_store_sk,
    coalesce(min(ss_customer_sk), -1) AS ss_customer_sk, coalesce(min(d_date), DATE '1990-01-01') AS ss_d_date,
    count(*) AS line_count, count(DISTINCT ss_item_sk) AS item_count,
    sum(coalesce(ss_quantity, 0))::BIGINT AS quantity,
    sum(coalesce(ss_coupon_amt, 0))::DECIMAL(17, 2) AS coupon_amt,
    sum(coalesce(ss_net_paid, 0))::DECIMAL(17, 2) AS net_paid,
    sum(coalesce(ss_net_profit, 0))::DECIMAL(17, 2) AS net_profit
FROM raw_store_sales LEFT JOIN raw_date_dim ON ss_sold_date_sk = d_date_sk
GROUP BY ss_ticket_number
