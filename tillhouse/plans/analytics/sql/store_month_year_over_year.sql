-- Each store's months, with the same month a year earlier.
WITH monthly AS (
    SELECT ss_store_sk, date_trunc('month', ss_d_date)::DATE AS sale_month, count(*) AS row_count,
        sum(ss_quantity)::BIGINT AS quantity, sum(ss_net_paid)::DECIMAL(17, 2) AS net_paid,
        avg(ss_quantity) AS avg_quantity
    FROM (${fact_lines})
    WHERE ss_d_date <> DATE '1990-01-01'
    GROUP BY ALL
)
SELECT later.*, earlier.net_paid AS prior_net_paid,
    CASE WHEN earlier.net_paid > 0 THEN (later.net_paid - earlier.net_paid)::DOUBLE / earlier.net_paid END AS growth
FROM monthly later
LEFT JOIN monthly earlier
    ON earlier.ss_store_sk = later.ss_store_sk AND earlier.sale_month + INTERVAL 1 YEAR = later.sale_month
