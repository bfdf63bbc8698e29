-- Each customer's spend on each day that they bought, and over the calendar spans ending on it.
SELECT *,
    (sum(net_paid) OVER (by_day RANGE INTERVAL 7 DAYS PRECEDING))::DECIMAL(17, 2) AS net_paid_7d,
    (sum(net_paid) OVER (by_day RANGE INTERVAL 30 DAYS PRECEDING))::DECIMAL(17, 2) AS net_paid_1m,
    (sum(net_paid) OVER (by_day RANGE INTERVAL 90 DAYS PRECEDING))::DECIMAL(17, 2) AS net_paid_1q,
    (ss_d_date - lag(ss_d_date) OVER by_day)::INT AS days_since_previous
FROM (
    SELECT ss_customer_sk, ss_d_date, sum(coalesce(ss_net_paid, 0))::DECIMAL(17, 2) AS net_paid
    FROM (${dated_lines})
    WHERE ss_customer_sk IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY ss_customer_sk ORDER BY ss_d_date)
