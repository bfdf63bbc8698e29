-- Yearly sales at every level of geography, with and without category.
SELECT year(ss_d_date)::INT AS sale_year, country, city, category, count(*) AS row_count,
    count(DISTINCT ss_ticket_number) AS ticket_count, sum(ss_quantity)::BIGINT AS quantity,
    sum(ss_net_paid)::DECIMAL(17, 2) AS net_paid, sum(ss_net_profit)::DECIMAL(17, 2) AS net_profit
FROM (${fact_lines})
GROUP BY sale_year, ROLLUP (country, city), ROLLUP (category)
