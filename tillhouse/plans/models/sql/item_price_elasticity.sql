-- Per item, the least-squares line of log quantity on the log of charged over list price.
SELECT ss_item_sk, count(*) AS line_count, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
    corr(y, x) ** 2 AS r_squared
FROM (
    SELECT *, ln(ss_sales_price::DOUBLE / ss_list_price::DOUBLE) AS x, ln(ss_quantity) AS y
    FROM raw_store_sales
    WHERE ss_item_sk IS NOT NULL AND ss_quantity > 0 AND ss_sales_price > 0 AND ss_list_price > 0
)
GROUP BY ss_item_sk
HAVING count(*) >= 30 AND count(DISTINCT ss_quantity) >= 2 AND count(DISTINCT ss_sales_price < ss_list_price) = 2
