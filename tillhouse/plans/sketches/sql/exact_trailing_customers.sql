-- Each store's customers over the past week, month and quarter, counted exactly for every day.
WITH visits AS (
    SELECT DISTINCT ss_store_sk AS store, ss_d_date AS visit_day, ss_customer_sk AS customer
    FROM (${dated_lines})
    WHERE ss_store_sk IS NOT NULL AND ss_customer_sk IS NOT NULL
), spans AS (
    SELECT store AS ss_store_sk, min(visit_day) AS first_day, max(visit_day) AS last_day FROM visits GROUP BY 1
)
SELECT ss_store_sk, d_date AS ss_d_date,
    count(DISTINCT customer) FILTER (visit_day >= d_date - 7) AS customers_7d,
    count(DISTINCT customer) FILTER (visit_day >= d_date - 30) AS customers_1m,
    count(DISTINCT customer) AS customers_1q
FROM spans
JOIN raw_date_dim ON d_date BETWEEN first_day AND last_day
LEFT JOIN visits ON store = ss_store_sk AND visit_day BETWEEN d_date - 90 AND d_date
GROUP BY ALL
