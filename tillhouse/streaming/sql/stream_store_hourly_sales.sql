-- Lines, units and takings per store, day and hour.
SELECT coalesce(ss_store_sk, -1) AS ss_store_sk, ss_d_date, ss_sold_time_sk // 3600 AS sale_hour,
    count(*) AS line_count, sum(coalesce(ss_quantity, 0))::BIGINT AS quantity,
    sum(coalesce(ss_net_paid, 0))::DECIMAL(17, 2) AS net_paid
FROM (${dated_lines})
WHERE ss_sold_time_sk BETWEEN 0 AND 86399
GROUP BY ALL
