-- The store-days that get a forecast, with their actual units and the flat baseline.
WITH lines AS (
    SELECT *, max(ss_d_date) OVER () - 28 AS cutoff FROM (${dated_lines}) WHERE ss_store_sk IS NOT NULL
), stores AS (
    SELECT ss_store_sk, cutoff, sum(coalesce(ss_quantity, 0)) / 91 AS baseline_quantity
    FROM lines
    WHERE cutoff - ss_d_date BETWEEN 0 AND 90
    GROUP BY ALL
)
SELECT ss_store_sk, ss_d_date, coalesce(sum(ss_quantity), 0)::BIGINT AS actual_quantity, baseline_quantity
FROM (SELECT *, cutoff + unnest(range(1, 29))::INT AS ss_d_date FROM stores)
LEFT JOIN lines USING (ss_store_sk, ss_d_date)
GROUP BY ALL
