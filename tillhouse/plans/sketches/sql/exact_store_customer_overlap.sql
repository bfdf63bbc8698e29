-- The exact Jaccard similarity of the customers of every two stores.
WITH visits AS (
    SELECT DISTINCT ss_store_sk AS store, ss_customer_sk AS customer
    FROM raw_store_sales
    WHERE ss_store_sk IS NOT NULL AND ss_customer_sk IS NOT NULL
), sizes AS (
    SELECT store, count(*) AS n FROM visits GROUP BY ALL
), shared AS (
    SELECT a.store AS x, b.store AS y, count(*) AS n FROM visits a JOIN visits b USING (customer) GROUP BY ALL
)
SELECT a.store AS store_a, b.store AS store_b, coalesce(shared.n / (a.n + b.n - shared.n), 0) AS jaccard
FROM sizes a JOIN sizes b ON a.store < b.store LEFT JOIN shared ON x = a.store AND y = b.store
