-- What each promotion sold, and when.
SELECT ss_promo_sk, min(ss_d_date) AS first_date, max(ss_d_date) AS last_date, count(*) AS line_count,
    coalesce(sum(ss_quantity), 0)::BIGINT AS quantity, coalesce(sum(ss_net_profit), 0)::DECIMAL(17, 2) AS net_profit
FROM (${dated_lines})
WHERE ss_promo_sk IS NOT NULL
GROUP BY ALL
