-- Each day's figures in the raw lines and in the fact, which every rollup must agree with.
SELECT *, fact_quantity AS store_quantity, fact_quantity AS customer_quantity, fact_quantity AS item_quantity,
    fact_rows > raw_lines AS is_inflated
FROM (
    SELECT ss_d_date, count(*) AS raw_lines, sum(ss_quantity)::BIGINT AS raw_quantity,
        sum(ss_net_paid)::DECIMAL(17, 2) AS raw_net_paid
    FROM (${clean_lines})
    GROUP BY ALL
) JOIN (
    SELECT ss_d_date, count(*) AS fact_rows, sum(ss_quantity)::BIGINT AS fact_quantity,
        sum(ss_net_paid)::DECIMAL(17, 2) AS fact_net_paid
    FROM (${fact_lines})
    GROUP BY ALL
) USING (ss_d_date)
